"""Dropping lines that many documents share, with DataFrame operations only.

Lines are compared by 128-bit hashes of their normalised text. An index of sorted runs holds the
hashes met so far, each with the number of documents and the last of them. A new batch of
documents is merged against the runs: hashes that no run has (an anti-join) form a run of their
own, the others are noted as repeats. When a level has gathered ``fan_in`` runs they are merged
into one run of the next level. Runs are tables bucketed and sorted by hash, so a batch shuffles
only its own hashes, however many the index holds.
"""

from __future__ import annotations

import string
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.llm.chat import let
from starloader.session import materialize, new_work_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
HASH = ["h1", "h2"]


class LineRuns:
    """Line hashes in levelled, sorted runs; every hash is in one run."""

    def __init__(self, spark: SparkSession, fan_in: int = 3):
        self.spark, self.fan_in = spark, fan_in
        self.levels: list[list[str]] = [[]]
        self.repeats: list[DataFrame] = []

    def _write(self, rows: DataFrame) -> str:
        name, buckets = f"line_run_{uuid.uuid4().hex}", int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (rows.repartition(buckets, *HASH).write.bucketBy(buckets, *HASH).sortBy(*HASH)
         .option("path", f"{new_work_dir(self.spark, 'line-run')}/data").saveAsTable(name))
        return name

    def _runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, lines: DataFrame) -> None:
        """Take in a batch: ``lines`` has a row for each line, with ``first`` on one of those that a document repeats."""
        batch = lines.groupBy(*HASH).agg(F.count_if("first").alias("docs"), F.max("doc_id").alias("last"))
        new = reduce(lambda rows, run: rows.join(run, HASH, "left_anti"), self._runs(), batch)
        older = bool(self._runs())
        name = self._write(new)
        if older:
            self.repeats.append(materialize(batch.join(self.spark.table(name), HASH, "left_anti"), "line-repeats"))
        self.levels[0].append(name)
        self._compact()

    def _compact(self) -> None:
        for level, names in enumerate(self.levels):
            if len(names) == self.fan_in:
                merged = self._write(reduce(DataFrame.unionByName, [self.spark.table(n) for n in names]))
                self._forget(names)
                self.levels[level] = []
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(merged)

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self, min_docs: int) -> DataFrame:
        """The hashes found in at least ``min_docs`` documents, with the ``last`` of these; ends the index."""
        runs = self._runs()
        if self.repeats:
            again = reduce(DataFrame.unionByName, self.repeats).groupBy(*HASH).agg(
                F.sum("docs").alias("more"), F.max("last").alias("later"))
            runs = [run.join(again, HASH, "left").select(*HASH, (F.col("docs") + F.coalesce("more", F.lit(0))).alias("docs"),
                                                         F.greatest("last", "later").alias("last")) for run in runs]
        common = materialize(reduce(DataFrame.unionByName, runs).where(F.col("docs") >= min_docs).drop("docs"), "common-lines")
        self._forget([name for level in self.levels for name in level])
        self.levels, self.repeats = [[]], []
        return common


def lower_ascii(text: Column) -> Column:
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _line_hashes(text: Column, min_chars: int) -> Column:
    """Hash, place and ``first`` flag of each line whose key is long enough: an array of structs."""
    keys = F.transform(F.split(lower_ascii(text), "\n"), lambda line: F.trim(line, F.lit(WHITE_SPACE)))
    hashed = F.transform(keys, lambda key, at: F.when(F.length(key) >= min_chars, F.struct(
        F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"), at.alias("at"))))

    def flag(lines: Column) -> Column:
        def is_first(line: Column, i: Column) -> Column:
            before = F.get(lines, i - 1)
            return (i == 0) | (before["h1"] != line["h1"]) | (before["h2"] != line["h2"])

        return F.transform(lines, lambda line, i: F.struct(
            line["h1"].alias("h1"), line["h2"].alias("h2"), line["at"].alias("at"), is_first(line, i).alias("first")))

    return let(F.array_sort(F.array_compact(hashed)), flag)


def _without(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the sorted places ``dropped``: the stretches between them, joined."""
    def keep(lines: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda at: at + 1))
        ends = F.concat(dropped, F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a))), "\n")

    return let(F.split(text, "\n"), keep)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4, fan_in: int = 3) -> DataFrame:
    """``docs`` with the lines that many documents share left in only one of them.

    A line's key is the line without white space at its ends and with A-Z in lower case. Lines
    whose key has at least ``min_chars`` code points and is in at least ``min_docs`` rows go from
    all rows but those of the largest ``doc_id`` that has the key. ``n_lines`` counts a text's lines before
    that and ``n_dropped`` those that went; columns so named are replaced, all others kept. A NULL
    or empty text is one empty line. A NULL ``doc_id`` counts as smaller than any other.

    The documents pass through the index in ``batches`` parts; the result does not depend on how many.
    """
    spark = docs.sparkSession
    text, row = F.coalesce("text", F.lit("")), F.xxhash64("doc_id", "text")
    found = docs.select("doc_id", row.alias("row"), F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch"),
                        F.explode(_line_hashes(text, min_chars)).alias("line")).select("doc_id", "row", "batch", "line.*")
    path = f"{new_work_dir(spark, 'lines')}/data"
    found.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema(found.schema).parquet(path)
    index = LineRuns(spark, fan_in)
    for batch in range(batches):
        index.add(lines.where(F.col("batch") == batch))
    common = index.close(min_docs)
    gone = lines.join(common, HASH).where("doc_id < last OR (doc_id IS NULL AND last IS NOT NULL)")
    gone = gone.groupBy(F.struct("doc_id", "row").alias("key")).agg(F.array_sort(F.collect_set("at")).alias("dropped"))

    whole = docs.select(F.struct("doc_id", row.alias("row")).alias("key"), F.struct(*docs.columns).alias("doc"))
    joined = whole.join(gone, "key", "left").select("doc.*", F.struct("dropped").alias("_line_dedup"))
    dropped = F.col("_line_dedup.dropped")
    return joined.withColumns({
        "n_lines": F.size(F.split(text, "\n")).cast("long"),
        "n_dropped": F.coalesce(F.size(dropped), F.lit(0)).cast("long"),
        "text": F.when(dropped.isNull(), F.col("text")).otherwise(_without(text, dropped)),
    }).drop("_line_dedup")
