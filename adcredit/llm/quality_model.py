"""Text quality from the perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model over the bytes of the
texts, so it needs no tokenizer and knows every language and script.  N-grams are
counted where the texts are read; their counts, contexts and lower orders are
then joined as Spark tables, sharded by their keys.  Documents are scored next to
where they are read: the finished table goes to the executors in shards of
bounded size, one pass over the texts for each.

A text that says the same words over and over is easy to predict, so its perplexity
does not give it away.  Its word pairs do: they come again soon after, which is
counted within each text.

Part of the trusted texts is held out of training.  The spread of their perplexities
and repeats, language by language, says which are usual.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from adcredit.llm import documents
from adcredit.llm.documents import broadcast_up_to
from adcredit.sources.sinks import checkpoint_dir

ORDER = 5
HELD_OUT_ONE_IN = 5
PRIOR_BYTES = 200
FENCE = 4.0
SHARD_ENTRIES = 4_000_000

# A word pair is repeated if it stood at most so many words before.
REPEAT_WITHIN = 64
PRIOR_PAIRS = 50
# Most trusted texts hardly repeat a pair, so their quartiles can coincide; this much more is always allowed.
REPEAT_MARGIN = 0.2

# Up to this many trusted ids are sent to every executor; beyond it the texts are shuffled to them.
BROADCAST_IDS = 1_000_000

_BLOCK = 1 << 20


def _grams(raw: bytes, order: int) -> np.ndarray:
    """For each byte the n-gram that it ends, packed into an integer; line feeds stand before the text."""
    data = np.frombuffer(b"\n" * (order - 1) + raw, np.uint8).astype(np.int64)
    packed = np.zeros(len(raw), np.int64)
    for i in range(order):
        packed = packed << 8 | data[i : i + len(raw)]
    return packed


def count_grams(texts: DataFrame, text_col: str, order: int) -> DataFrame:
    """``(gram, n)`` of all n-grams of the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = pd.Series(dtype="int64")
        for batch in batches:
            joined = [_grams((t or "").encode("utf-8", "surrogatepass"), order) for t in batch.column(0).to_pylist()]
            for start in range(0, len(joined), 500):
                grams, n = np.unique(np.concatenate(joined[start : start + 500]), return_counts=True)
                kept = kept.add(pd.Series(n, grams), fill_value=0)
                if len(kept) > SHARD_ENTRIES // 4:
                    yield _counted(kept)
                    kept = pd.Series(dtype="int64")
        yield _counted(kept)

    return texts.select(text_col).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _counted(counts: pd.Series) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(counts.index.to_numpy(np.int64)), pa.array(counts.to_numpy(np.int64))], ["gram", "n"]
    )


def _discounts(counts: DataFrame) -> tuple[float, float, float]:
    """The amounts taken off counts of one, two and more, from how many n-grams occur one to four times."""
    row = counts.agg(*(F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5))).first()
    n1, n2, n3, n4 = row
    if not n1 or not n2 or not n3:
        return 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(d if 0 < d < i else i / 2 for i, d in enumerate(found, 1))


def train(texts: DataFrame, text_col: str, order: int = ORDER) -> DataFrame:
    """The model as one table ``(length, gram, log_p, log_rest)``.

    ``log_p`` is the log probability of the n-gram's last byte after the others;
    ``log_rest``, the log of what its bytes as a context leave to shorter contexts
    (NULL where it never is one).
    """
    checkpoint_dir(texts.sparkSession)
    # Lower orders count the different bytes before an n-gram, not its occurrences.
    counts = {order: count_grams(texts, text_col, order).checkpoint()}
    for length in range(order - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * length) - 1))
        counts[length] = counts[length + 1].groupBy(suffix.alias("gram")).agg(F.count("*").alias("n")).checkpoint()

    lower, tables = None, []
    for length in range(1, order + 1):
        one, two, more = _discounts(counts[length])
        off = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        grams = counts[length].withColumns({"context": F.shiftright("gram", 8), "off": off})
        contexts = grams.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("rest"))
        grams = grams.join(contexts, "context")
        if lower is None:
            shorter = grams.withColumn("lower_p", F.lit(1 / 256))
        else:
            suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * (length - 1)) - 1))
            shorter = grams.withColumn("suffix", suffix).join(
                lower.select(F.col("gram").alias("suffix"), F.col("p").alias("lower_p")), "suffix"
            )
        p = (F.col("n") - F.col("off")) / F.col("total") + F.col("rest") * F.col("lower_p")
        lower = shorter.select("gram", p.alias("p")).checkpoint()
        tables.append(lower.select(F.lit(length).alias("length"), "gram", F.log("p").alias("log_p"), F.lit(None).cast("double").alias("log_rest")))
        tables.append(
            contexts.select(F.lit(length - 1).alias("length"), F.col("context").alias("gram"), F.lit(None).cast("double").alias("log_p"), F.log("rest").alias("log_rest"))
        )
    return reduce(DataFrame.unionByName, tables).checkpoint()


class _Shard:
    """The part of the model for predictions after certain bytes, as sorted arrays."""

    def __init__(self, rows: pa.Table, order: int, after: np.ndarray):
        self.order, self.after = order, after
        lengths, grams, log_p, log_rest = (rows[c].to_numpy() for c in ("length", "gram", "log_p", "log_rest"))

        def table(length: int, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            own = np.flatnonzero((lengths == length) & ~np.isnan(values))
            own = own[grams[own].argsort()]
            return np.append(grams[own], np.iinfo(np.int64).max), np.append(values[own], 0.0)

        self.p = {n: table(n, log_p) for n in range(1, order + 1)}
        self.rest = {n: table(n, log_rest) for n in range(order)}

    def log_likelihood(self, text: str) -> float:
        raw, total = text.encode("utf-8", "surrogatepass"), 0.0
        for start in range(0, len(raw), _BLOCK):
            grams = _grams(raw[max(0, start - self.order + 1) : start + _BLOCK], self.order)[min(start, self.order - 1) :]
            grams = grams[self.after[grams >> 8 & 0xFF]]
            for length in range(self.order, 0, -1):
                keys, values = self.p[length]
                at = keys.searchsorted(grams)
                known = keys[at] == grams
                total += values[at[known]].sum()
                grams = grams[~known]
                if not len(grams):
                    break
                # Unknown after this context: on to the shorter one, with what this one leaves to it.
                contexts, rests = self.rest[length - 1]
                at = contexts.searchsorted(grams >> 8)
                total += rests[at[contexts[at] == grams >> 8]].sum()
                grams = grams & (1 << 8 * (length - 1)) - 1 if length > 1 else grams
            else:
                total -= len(grams) * math.log(256)
        return total


def _scorer(shard: Broadcast):
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shard.value.log_likelihood).astype("float64")

    return score


def log_likelihoods(docs: DataFrame, text_col: str, model: DataFrame, order: int = ORDER) -> DataFrame:
    """``docs`` with ``n_bytes`` and ``log_likelihood`` of each text; NULL counts as empty.

    The model is sent out in as many shards as keep each to about
    ``SHARD_ENTRIES`` rows, split by the byte before the predicted one.
    """
    before = F.when(F.col("log_p").isNotNull(), F.shiftright("gram", 8)).otherwise(F.col("gram")).bitwiseAND(F.lit(255))
    context_free = (F.col("length") == 0) | ((F.col("length") == 1) & F.col("log_p").isNotNull())
    keyed = model.withColumn("before", F.when(~context_free, before))
    sizes = {r["before"]: r["count"] for r in keyed.groupBy("before").count().collect()}  # 257 rows at most
    shards, filled = [[]], 0
    for byte in range(256):
        if filled and filled + sizes.get(byte, 0) > SHARD_ENTRIES:
            shards.append([])
            filled = 0
        shards[-1].append(byte)
        filled += sizes.get(byte, 0)

    spark = docs.sparkSession
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    if len(shards) > 1:
        # Numbers of rows that were shuffled differ from pass to pass unless they are stored.
        checkpoint_dir(spark)
        rows = rows.checkpoint()
    scored = []
    for own in shards:
        part = keyed.where(F.col("before").isNull() | F.col("before").isin(own)).drop("before")
        shard = spark.sparkContext.broadcast(_Shard(part.toArrow(), order, np.isin(np.arange(256), own)))
        scored.append(rows.withColumn("log_likelihood", _scorer(shard)(F.coalesce(text_col, F.lit("")))))
    result = scored[0]
    for more in scored[1:]:
        result = result.join(more.select("_row", F.col("log_likelihood").alias("_more")), "_row")
        result = result.withColumn("log_likelihood", F.col("log_likelihood") + F.col("_more")).drop("_more")
    return result.drop("_row").withColumn("n_bytes", F.octet_length(F.coalesce(text_col, F.lit(""))).cast("long"))


def repeated_share(text: str) -> float:
    """The share of word pairs that stood in the text shortly before, as if ``PRIOR_PAIRS`` new ones followed.

    Words are what white space separates.  Very long texts are read in blocks.
    """
    repeated = pairs = 0
    for start in range(0, len(text), _BLOCK):
        numbers: dict[str, int] = {}
        words = np.array([numbers.setdefault(w, len(numbers)) for w in text[start : start + _BLOCK].split()], np.int64)
        keys = words[:-1] << 32 | words[1:]
        places = keys.argsort(kind="stable")
        same = keys[places[1:]] == keys[places[:-1]]
        repeated += int((same & (np.diff(places) <= REPEAT_WITHIN)).sum())
        pairs += len(keys)
    return repeated / (pairs + PRIOR_PAIRS)


@F.pandas_udf(DoubleType())
def _repeated(texts: pd.Series) -> pd.Series:
    return texts.map(repeated_share).astype("float64")


def judge(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = ORDER,
    fence: float = FENCE,
) -> DataFrame:
    """``(id_col, lang, n_bytes, perplexity, highest, repeated, most_repeated, kept)`` for every row of ``docs``.

    The model learns from the documents whose ids are in ``trusted_ids``, but for
    one in ``HELD_OUT_ONE_IN``.  ``perplexity`` is per byte; short texts are drawn
    towards the usual value of their language, as if ``PRIOR_BYTES`` usual bytes
    followed, because a few bytes say little.  A document is kept up to ``highest``:
    the upper quartile of the held-out documents in its language, plus ``fence``
    times the distance between the quartiles.  ``repeated``, the share of word pairs
    that stood shortly before, has its limit ``most_repeated`` from the same
    documents, at least ``REPEAT_MARGIN`` above their upper quartile.  Languages without
    held-out documents, NULL among them, use those of all languages; without any
    trusted text every document is kept.  A NULL or empty text is kept, for it has
    no bytes that speak against it.  Repeated rows are judged alike.
    """
    checkpoint_dir(docs.sparkSession)
    ids = broadcast_up_to(trusted_ids.select(F.col(id_col).alias("_trusted")).distinct().checkpoint(), BROADCAST_IDS)
    held_out = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT_ONE_IN)) == 0
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    learnt = texts.join(ids, F.col("id") == F.col("_trusted"), "left_semi").where(~held_out)
    model = train(learnt, "text", order)

    counted = texts.withColumn("repeated", _repeated(F.coalesce("text", F.lit(""))))
    scored = log_likelihoods(counted, "text", model, order).drop("text").checkpoint()
    usual = scored.join(ids, F.col("id") == F.col("_trusted"), "left_semi").where(held_out & (F.col("n_bytes") > 0))
    by_lang = usual.cube("lang").agg(
        F.grouping("lang").alias("pooled"), (-F.sum("log_likelihood") / F.sum("n_bytes")).alias("mean")
    )
    means = by_lang.where("pooled = 0 AND lang IS NOT NULL").select("lang", "mean")
    pooled = by_lang.where("pooled = 1").select(F.col("mean").alias("pooled_mean"))

    def drawn_in(rows: DataFrame) -> DataFrame:
        mean = F.coalesce("mean", F.lit(_scalar(pooled)))
        loss = (mean * PRIOR_BYTES - F.col("log_likelihood")) / (F.col("n_bytes") + PRIOR_BYTES)
        return rows.join(means, "lang", "left").withColumn("loss", loss)

    quartiles = (
        drawn_in(usual)
        .cube("lang")
        .agg(
            F.grouping("lang").alias("pooled"),
            F.percentile_approx("loss", [0.25, 0.75], 10_000).alias("q"),
            F.percentile_approx("repeated", [0.25, 0.75], 10_000).alias("r"),
        )
        .select(
            "lang",
            "pooled",
            (F.col("q")[1] + fence * (F.col("q")[1] - F.col("q")[0])).alias("high"),
            (F.col("r")[1] + F.greatest(fence * (F.col("r")[1] - F.col("r")[0]), F.lit(REPEAT_MARGIN))).alias("most"),
        )
        .checkpoint()
    )
    high, most = (_scalar(quartiles.where("pooled = 1").select(c)) for c in ("high", "most"))
    fences = quartiles.where("pooled = 0 AND lang IS NOT NULL").drop("pooled")
    return (
        drawn_in(scored)
        .join(fences, "lang", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("lang"),
            "n_bytes",
            F.exp("loss").alias("perplexity"),
            F.exp(F.coalesce("high", F.lit(high))).alias("highest"),
            "repeated",
            F.coalesce("most", F.lit(most)).cast("double").alias("most_repeated"),
        )
        .withColumn("usual", (F.col("perplexity") <= F.col("highest")) & (F.col("repeated") <= F.col("most_repeated")))
        .withColumn("kept", (F.col("n_bytes") == 0) | F.coalesce("usual", F.lit(True)))
        .drop("usual")
    )


def _scalar(one_row: DataFrame) -> float | None:
    row = one_row.first()
    return None if row is None or row[0] is None else float(row[0])


def trusted_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that people have labelled as good."""
    return documents.read(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and repeats of all ``documents`` beside those usual in texts labelled good, and which are kept."""
    return judge(documents.read(spark, tables_dir), trusted_labels(spark, tables_dir))
