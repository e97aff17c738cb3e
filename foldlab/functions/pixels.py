"""NumPy kernels for one image; Spark runs them inside Arrow batches.

Images are 8-bit HWC arrays (rows, columns, channels) or float CHW tensors.
Geometry follows pixel centres: source coordinates of output pixel i are
(i + 0.5) * in / out - 0.5, and rotations turn about ((W - 1) / 2, (H - 1) / 2).
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np


def decode(pixels: bytes, height: int, width: int, channels: int) -> np.ndarray:
    return np.frombuffer(pixels, dtype=np.uint8).reshape(height, width, channels)


def to_rgb(img: np.ndarray) -> np.ndarray:
    """Grey repeated into R, G, B; alpha dropped; RGB unchanged."""
    c = img.shape[2]
    if c == 3:
        return img
    if c in (1, 2):
        return np.repeat(img[:, :, :1], 3, axis=2)
    if c == 4:
        return img[:, :, :3]
    raise ValueError(f"unsupported channel count {c}")


@lru_cache(maxsize=256)
def resize_weights(n_in: int, n_out: int) -> np.ndarray:
    """(n_out, n_in) triangle-filter weights, radius max(1, n_in / n_out), renormalised."""
    scale = n_in / n_out
    radius = max(1.0, scale)
    centres = (np.arange(n_out) + 0.5) * scale - 0.5
    d = (np.arange(n_in)[None, :] - centres[:, None]) / radius
    w = np.clip(1.0 - np.abs(d), 0.0, None)
    w /= w.sum(axis=1, keepdims=True)
    w.setflags(write=False)
    return w


@lru_cache(maxsize=512)
def _taps(n_in: int, n_out: int, kind: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """The two source places of each output pixel and their weights.

    None where a product with all weights is better: an image that shrinks has more
    places, and one that grows a lot has few weights in all.
    """
    if n_in > n_out or 4 * n_in <= n_out:
        return None
    w = resize_weights(n_in, n_out)
    low = (w > 0).argmax(axis=1)
    high = np.minimum(low + 1, n_in - 1)
    rows = np.arange(n_out)
    return low, high, w[rows, low].astype(kind), np.where(high > low, w[rows, high], 0.0).astype(kind)


def resize_planes(planes: np.ndarray, height: int, width: int) -> np.ndarray:
    """Antialiased bilinear resize of a (channels, rows, columns) array, in float64 unless it is float32."""
    x = planes if planes.dtype == np.float32 else planes.astype(np.float64)
    taps = _taps(x.shape[1], height, x.dtype)
    if taps:
        low, high, one, other = taps
        below = x[:, high]
        below *= other[:, None]
        x = x[:, low]
        x *= one[:, None]
        x += below
    else:
        x = resize_weights(x.shape[1], height).astype(x.dtype) @ x
    taps = _taps(x.shape[2], width, x.dtype)
    if taps:
        low, high, one, other = taps
        right = np.take(x, high, axis=2, mode="clip")
        right *= other
        x = np.take(x, low, axis=2, mode="clip")
        x *= one
        x += right
        return x
    return x @ resize_weights(x.shape[2], width).astype(x.dtype).T


def resize_float(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Antialiased bilinear resize of an HWC array, in float64."""
    return resize_planes(img.transpose(2, 0, 1), height, width).transpose(1, 2, 0)


def resize(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """8-bit resize: the float result rounded to the nearest value in 0-255."""
    if img.shape[0] == height and img.shape[1] == width:
        return img
    return np.ascontiguousarray(resize_bytes(img.transpose(2, 0, 1), height, width).transpose(1, 2, 0))


def resize_bytes(planes: np.ndarray, height: int, width: int) -> np.ndarray:
    """8-bit :func:`resize_planes`, rounded to the nearest value in 0-255."""
    if planes.shape[1:] == (height, width):
        return planes
    x = resize_planes(planes, height, width)
    return np.clip(np.rint(x, out=x), 0, 255, out=x).astype(np.uint8)


def resized_channels(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """The different channels of an image's RGB form, resized: one for a grey image, else three."""
    return resize_bytes((img[:, :, :1] if img.shape[2] < 3 else to_rgb(img)).transpose(2, 0, 1), height, width)


def prepared(img: np.ndarray, height: int, width: int, mean, std) -> np.ndarray:
    """An image of any channels in RGB form, resized, as a tensor, normalised.

    A grey image is resized once, and each channel's 256 possible values are normalised once.
    """
    values = normalize(np.broadcast_to(np.arange(256, dtype=np.float32) / np.float32(255.0), (3, 1, 256)), mean, std)[:, 0]
    planes = resized_channels(img, height, width)
    return np.stack([np.take(values[c], planes[c % len(planes)]) for c in range(3)])


def to_tensor(img: np.ndarray) -> np.ndarray:
    """HWC bytes to CHW float32 in [0, 1]."""
    return np.ascontiguousarray(img.transpose(2, 0, 1)).astype(np.float32) / np.float32(255.0)


def normalize(t: np.ndarray, mean, std) -> np.ndarray:
    mean = np.asarray(mean, dtype=np.float64)
    std = np.asarray(std, dtype=np.float64)
    if np.any(std == 0):
        raise ValueError("normalize: a channel deviation is zero")
    return ((t - mean[:, None, None]) / std[:, None, None]).astype(np.float32)


def normalize_covered(planes: np.ndarray, cover: np.ndarray, mean, std) -> np.ndarray:
    """:func:`normalize` after linear steps that may leave parts of an image empty.

    ``planes`` are the 8-bit values of one or three channels after these steps, and
    ``cover`` is what the same steps make of a plane of ones. The result equals that of
    normalising first, where empty parts are 0.
    """
    if np.any(np.asarray(std) == 0):
        raise ValueError("normalize: a channel deviation is zero")
    out = np.empty((3, *cover.shape), np.float32)
    for c, (m, s) in enumerate(zip(mean, std, strict=True)):
        np.multiply(planes[c % len(planes)], np.float32(1 / (255.0 * s)), out=out[c])
        out[c] -= cover * np.float32(m / s)
    return out


def crop_box(height: int, width: int, draw, scale=(0.8, 1.0), ratio=(0.9, 1.1), tries: int = 10):
    """(top, left, crop_height, crop_width) of a random resized crop.

    ``draw(name)`` returns a uniform number in [0, 1). Up to ``tries`` draws of an
    area share in ``scale`` and a log-uniform aspect ratio in ``ratio``; the first
    box that fits gets a uniform top-left corner. Otherwise the centre crop of
    the largest box within the ratio range.
    """
    area = height * width
    log_lo, log_hi = math.log(ratio[0]), math.log(ratio[1])
    for i in range(tries):
        s = scale[0] + (scale[1] - scale[0]) * draw(f"scale{i}")
        r = math.exp(log_lo + (log_hi - log_lo) * draw(f"ratio{i}"))
        cw = int(round(math.sqrt(s * area * r)))
        ch = int(round(math.sqrt(s * area / r)))
        if 0 < cw <= width and 0 < ch <= height:
            top = min(int(draw("top") * (height - ch + 1)), height - ch)
            left = min(int(draw("left") * (width - cw + 1)), width - cw)
            return top, left, ch, cw
    in_ratio = width / height
    if in_ratio < ratio[0]:
        cw, ch = width, int(round(width / ratio[0]))
    elif in_ratio > ratio[1]:
        ch, cw = height, int(round(height * ratio[1]))
    else:
        cw, ch = width, height
    return (height - ch) // 2, (width - cw) // 2, ch, cw


def warp_nearest(t: np.ndarray, angle: float, shift_x: float = 0.0, shift_y: float = 0.0, scale: float = 1.0) -> np.ndarray:
    """Inverse warp of a CHW tensor: scale, rotate by ``angle`` degrees, then shift.

    Each output pixel, centred on ((W - 1) / 2, (H - 1) / 2), takes the nearest
    source pixel at the inverse position; outside the image it is 0.
    """
    c, h, w = t.shape
    rot = math.radians(angle)
    cos, sin = math.cos(rot) / scale, math.sin(rot) / scale
    cx, cy = (w - 1) * 0.5, (h - 1) * 0.5
    x = np.arange(w, dtype=np.float64) - cx - shift_x
    y = (np.arange(h, dtype=np.float64) - cy - shift_y)[:, None]
    ix, iy = (cos * x + cx) + sin * y, (cy - sin * x) + cos * y
    for place, end in ((ix, w), (iy, h)):
        np.rint(place, out=place)
        np.clip(place, -1, end, out=place)
    # Places outside fall on a column and a row of zeros behind the pixels; -1 wraps round to them.
    padded = np.zeros((c, h + 1, w + 1), t.dtype)
    padded[:, :h, :w] = t
    iy *= w + 1
    iy += ix
    return np.take(padded.reshape(c, -1), iy.astype(np.intp), axis=1, mode="wrap")


def rotate_nearest(t: np.ndarray, angle: float) -> np.ndarray:
    """Rotation on the same canvas; positive angles turn counter-clockwise on screen."""
    return warp_nearest(t, -angle)


def gaussian_kernel3(sigma: float) -> np.ndarray:
    d = np.array([-1.0, 0.0, 1.0])
    k = np.exp(-(d * d) / (2.0 * sigma * sigma))
    return k / k.sum()


def gaussian_blur3(t: np.ndarray, sigma: float) -> np.ndarray:
    """3 x 3 separable Gaussian blur of a CHW tensor, along rows then columns.

    Padding reflects without repeating the edge (index -1 reads index 1). The sums are
    taken in the precision of ``t``.
    """
    side, centre, _ = gaussian_kernel3(sigma).tolist()
    c, h, w = t.shape
    p = np.empty((c, h + 2, w), t.dtype)
    rows = p[:, 1:-1]
    np.add(t[:, :, :-2], t[:, :, 2:], out=rows[:, :, 1:-1])
    rows[:, :, 0], rows[:, :, -1] = 2 * t[:, :, min(1, w - 1)], 2 * t[:, :, max(w - 2, 0)]
    rows *= side
    rows += centre * t
    p[:, 0], p[:, -1] = rows[:, min(1, h - 1)], rows[:, max(h - 2, 0)]
    x = p[:, :-2] + p[:, 2:]
    x *= side
    rows *= centre
    x += rows
    return x


def channel_stats(img: np.ndarray):
    """Per-channel mean and n-1 deviation of an HWC image in [0, 1] units."""
    x = img.reshape(-1, img.shape[2]).astype(np.float64) / 255.0
    mean = x.mean(axis=0)
    std = x.std(axis=0, ddof=1) if x.shape[0] > 1 else np.full(img.shape[2], np.nan)
    return mean, std
