"""Token counts by source, language and tokenizer, kept current by batches of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldlab.session import Steps

_KEY = ["doc_id", "tokenizer"]
_GROUP = ["source", "lang", "tokenizer"]
_ENTRY = "doc_id long, tokenizer string, source string, lang string, documents long, tokens long"
_SUM = "source string, lang string, tokenizer string, documents long, tokens long"
_COMMIT = "batch_id string, entries string, sums string"


class TokenTotals:
    """A rollup in ``folder`` that takes signed changes instead of recounting documents.

    Every commit writes two tables into new folders: entries, which take back what a
    changed document counted before (-1 document, minus its tokens) and add what it
    counts now, and their sums by source, language and tokenizer. One row in the commit
    log makes both count. A batch that stopped halfway is in no log row and can be sent
    again; a batch that is in the log already changes nothing. Use one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, folder: str) -> TokenTotals:
        """Start an empty rollup; fails if ``folder`` has one."""
        spark.createDataFrame([], _COMMIT).write.parquet(f"{folder.rstrip('/')}/commits")
        return cls(spark, folder)

    def _commits(self) -> dict[str, tuple[str, str]]:
        """Tables of each committed batch; of a batch logged twice, the same one is always taken."""
        rows = self.spark.read.schema(_COMMIT).parquet(f"{self.folder}/commits").collect()
        return {r.batch_id: (r.entries, r.sums) for r in sorted(rows, reverse=True)}

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply a batch once; returns false if it was applied before.

        ``changes`` has ``doc_id``, ``tokenizer``, ``action``, ``source``, ``lang`` and
        ``tokens``. ``insert`` and ``revise`` both set what a document counts under a
        tokenizer, ``delete`` takes it out; deleting an unknown document does nothing.
        If a batch names a document more than once, a deletion wins, then the largest
        count. Null counts are 0, null sources and languages form groups of their own,
        and rows without ``doc_id``, ``tokenizer`` or a known action are left out.
        """
        commits = self._commits()
        if batch_id in commits:
            return False
        steps = Steps(self.spark, "token-totals")
        known = changes.where("doc_id is not null and tokenizer is not null and action in ('insert', 'revise', 'delete')")
        order = F.struct((F.col("action") == "delete").alias("gone"), F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"), "source", "lang")
        latest = steps.keep(known.groupBy(F.col("doc_id").cast("long").alias("doc_id"), "tokenizer").agg(F.max(order).alias("now")), "changes")
        added = latest.where("!now.gone").select(*_KEY, "now.source", "now.lang", F.lit(1).cast("long").alias("documents"), "now.tokens")
        counted = self._read([entries for entries, _ in commits.values()], _ENTRY).join(latest.select(*_KEY), _KEY, "left_semi")
        taken = counted.withColumns({c: -F.col(c) for c in ("documents", "tokens")})
        signed = added.unionByName(taken).groupBy(*_KEY, "source", "lang").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        paths = [f"{steps.folder}/entries", f"{steps.folder}/sums"]
        signed.where("documents != 0 or tokens != 0").write.parquet(paths[0])
        sums = self._read(paths[:1], _ENTRY).groupBy(*_GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        sums.write.parquet(paths[1])
        self.spark.createDataFrame([(batch_id, *paths)], _COMMIT).coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of each source, language and tokenizer, from the sums of all batches."""
        sums = self._read([sums for _, sums in self._commits().values()], _SUM)
        return sums.groupBy(*_GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")
