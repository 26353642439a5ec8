"""Phrase mining: word sequences that stand together far more often than their parts do.

Every word of a text starts a suffix, of which only the first words matter. Tasks
send suffixes to buckets by their leading words; each bucket then sorts pointers to
its suffixes by multikey three-way quicksort. The suffixes equal to the pivot in
their first d words are the occurrences of a phrase of d words, so the size of that
part is the phrase's count, and parts that are too small are given up at once.

Very common words would make some buckets too large. A suffix is therefore sent by
its words up to the first one that isn't very common. Phrases of very common words
alone then lie in many buckets, and their counts are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from wharf.llm.text import by_size
from wharf.session import new_work_dir

WORDS = 4
LEAST_COUNT, TOP = 30, 2000
#: A candidate goes if a longer one that holds it has at least this percentage of its count.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
UNKNOWN = "und"
#: Suffixes per bucket, and characters of text that are cut up together.
BUCKET_SUFFIXES, BATCH_CHARS = 1_000_000, 8_000_000
#: A word rarer than one in so many never counts as very common.
RAREST_COMMON = 100_000
#: Lower case for A to Z, a full stop for every character that ends a piece, a space for a tab.
CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz.......... ")


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Numbers of all words in order, 0 between pieces, and the words by number (the first stands for the gap)."""
    words = pa.array(b" . ".join([b"", *texts, b""]).translate(CLEAN).replace(b".", b" . ").split(), pa.binary()).dictionary_encode()
    return words.indices.to_numpy(), words.dictionary.to_pylist()


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """Tokens of the texts of each language (columns ``lang`` and ``text``), in bounded parts."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(1).to_pylist()]
        langs = np.array([UNKNOWN if g is None else g for g in batch.column(0).to_pylist()], dtype=object)
        for part in by_size(texts, BATCH_CHARS):
            for lang in set(langs[part]):
                yield lang, *_tokens([texts[part][i] for i in np.flatnonzero(langs[part] == lang)])


def _common_words(texts: DataFrame, work: str, bucket_suffixes: int) -> tuple[dict[str, int], dict[str, int], dict[str, set[bytes]]]:
    """Number of words, number of buckets and the very common words of each language.

    A word is very common if it makes up over a quarter of an average bucket, and
    at least about one word in 100,000, which bounds how many there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, ids, words in _by_language(batches):
            seen = np.bincount(ids, minlength=len(words))
            seen[0] = 0
            total = int(seen.sum())
            often = np.flatnonzero(seen * RAREST_COMMON > total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * (len(often) + 1), pa.string()),
                                              "word": pa.array([None, *[words[i] for i in often]], pa.binary()),
                                              "n": pa.array([total, *seen[often].tolist()], pa.int64())})

    texts.mapInArrow(count, "lang string, word binary, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n")).write.parquet(work)
    counts = texts.sparkSession.read.parquet(work)
    totals = counts.where("word is null").select("lang", F.col("n").alias("total"), F.floor(F.col("n") / bucket_suffixes + 1).alias("buckets"))
    sizes = totals.collect()
    common = {r.lang: set() for r in sizes}
    for r in counts.where("word is not null").join(totals, "lang").where("n * 4 * buckets > total").select("lang", "word").collect():
        common[r.lang].add(bytes(r.word))
    return {r.lang: r.total for r in sizes}, {r.lang: r.buckets for r in sizes}, common


def _suffixes(ids: np.ndarray) -> np.ndarray:
    """The first words of the suffix at every word, 0 from the end of its piece on."""
    padded = np.concatenate([ids, np.zeros(WORDS, ids.dtype)])
    table = np.stack([padded[i:i + len(ids)] for i in range(WORDS)], axis=1)
    for i in range(1, WORDS):
        table[table[:, i - 1] == 0, i] = 0
    return table[table[:, 0] != 0]


def _merged(table: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each different suffix once, with how often it occurs."""
    keys = table[:, ::2].astype(np.int64) * n_words + table[:, 1::2]
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])) if len(keys) else order
    return table[order[first]], np.diff(np.append(first, len(keys)))


def _open_words(table: np.ndarray, very: np.ndarray) -> np.ndarray:
    """How many words of each suffix, up to all but the last, come before the first one that isn't very common."""
    return np.logical_and.accumulate(very[table[:, :-1]], axis=1).sum(axis=1)


def _buckets(table: np.ndarray, words: list[bytes], very: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each suffix, from its words up to the first one that isn't very common."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    found, deep = hashes[table[:, 0]], _open_words(table, very)
    for i in range(1, WORDS):
        more = deep >= i
        mixed = found[more]
        found[more] = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + hashes[table[more, i]]
    return (found % np.uint64(buckets)).astype(np.int64)


def _packed(table: np.ndarray, words: list[bytes], copies: np.ndarray) -> dict[str, bytes]:
    """Suffixes with only the words that they use, as short byte strings."""
    used = np.zeros(len(words), bool)
    used[table] = True
    used[0] = True
    place = np.cumsum(used) - 1
    kind = np.uint16 if place[-1] < 1 << 16 else np.uint32
    return {"words": b" ".join([words[i] for i in np.flatnonzero(used)]), "suffixes": place[table].astype(kind).T.tobytes(),
            "copies": copies.astype(np.uint32).tobytes()}


def phrase_counts(suffixes: np.ndarray, copies: np.ndarray, open_words: np.ndarray, least_count: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort: (a suffix, d, count) for each phrase that the first d words of suffixes form.

    ``suffixes`` holds word numbers (0: no word) and ``copies`` how often each
    suffix occurs. Parts that occur less than ``least_count`` times are given up,
    unless the phrase has at most ``open_words`` words: it then lies in other
    buckets too, and every count is needed.
    """
    parts = [(np.arange(len(suffixes)), 0)] if len(suffixes) else []
    while parts:
        pointers, depth = parts.pop()
        column = suffixes[pointers, depth]
        pivot = column[len(column) // 2]
        for rest in (pointers[column < pivot], pointers[column > pivot]):
            if len(rest) and (copies[rest].sum() >= least_count or open_words[rest].max() > depth):
                parts.append((rest, depth))
        if pivot == 0:
            continue
        equal = pointers[column == pivot]
        count = int(copies[equal].sum())
        if count >= least_count or open_words[equal[0]] > depth:
            yield int(equal[0]), depth + 1, count
            if depth + 1 < WORDS:
                parts.append((equal, depth + 1))


def frequent_phrases(spark: SparkSession, docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least_count: int = LEAST_COUNT,
                     bucket_suffixes: int = BUCKET_SUFFIXES) -> tuple[DataFrame, dict[str, int]]:
    """Every phrase of one to four words that a language has ``least_count`` times or more, and each language's number of words.

    Columns: ``lang``, ``phrase`` (joined by spaces), ``words`` (how many) and ``a`` (occurrences).
    """
    work = new_work_dir(spark, "phrases")
    texts = docs.select(F.col(f"`{lang_col}`").cast("string").alias("lang"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    totals, buckets, common = _common_words(texts, f"{work}/words", bucket_suffixes)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, ids, words in _by_language(batches):
            table, copies = _merged(_suffixes(ids), len(words))
            if not len(table):
                continue
            bucket = _buckets(table, words, np.array([w in common[lang] for w in words]), buckets[lang])
            order = np.argsort(bucket, kind="stable")
            found, starts = np.unique(bucket[order], return_index=True)
            for b, rows in zip(found, np.split(order, starts[1:])):
                yield pa.RecordBatch.from_pylist([{"lang": lang, "bucket": int(b), **_packed(table[rows], words, copies[rows])}], blocks)

    blocks = pa.schema([("lang", pa.string()), ("bucket", pa.int64()), ("words", pa.binary()), ("suffixes", pa.binary()), ("copies", pa.binary())])

    def count(blocks: pa.Table) -> pa.Table:
        lang = blocks["lang"][0].as_py()
        number = {b".": 0}
        tables, copies = [], []
        for block in blocks.select(["words", "suffixes", "copies"]).to_pylist():
            words = block["words"].split(b" ")
            of = np.array([number.setdefault(w, len(number)) for w in words], np.int32)
            copies.append(np.frombuffer(block["copies"], np.uint32))
            kind = np.uint16 if len(words) <= 1 << 16 else np.uint32
            tables.append(of[np.frombuffer(block["suffixes"], kind).reshape(WORDS, -1)].T)
        suffixes, words = np.concatenate(tables), list(number)
        very = np.array([w in common[lang] for w in words])
        found = list(phrase_counts(suffixes, np.concatenate(copies).astype(np.int64), _open_words(suffixes, very), least_count))
        return pa.table({"lang": pa.array([lang] * len(found), pa.string()),
                         "phrase": pa.array([b" ".join([words[w] for w in suffixes[i, :d]]) for i, d, _ in found], pa.binary()),
                         "words": pa.array([d for _, d, _ in found], pa.int32()), "a": pa.array([n for _, _, n in found], pa.int64())})

    parts = texts.mapInArrow(route, "lang string, bucket bigint, words binary, suffixes binary, copies binary") \
        .groupBy("lang", "bucket").applyInArrow(count, "lang string, phrase binary, words int, a bigint")
    parts.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("a").alias("a")) \
        .where(F.col("a") >= least_count).write.parquet(f"{work}/counts")
    return spark.read.parquet(f"{work}/counts"), totals


def _piece(first: str, words: str) -> F.Column:
    """The words of ``phrase`` from the ``first`` on, as text."""
    return F.expr(f"array_join(slice(split(phrase, ' '), {first}, {words}), ' ')")


def collocations(spark: SparkSession, docs: DataFrame, lang_col: str = "lang", text_col: str = "text", top: int = TOP,
                 least_count: int = LEAST_COUNT, bucket_suffixes: int = BUCKET_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose words belong together most, of those found ``least_count`` times or more.

    Texts are put in lower case (A to Z) and cut into pieces at ``.,;:!?`` and line
    breaks; phrases don't cross pieces. A phrase scores by its count ``a`` against
    the counts ``l`` and ``r`` of its two parts, at the cut where that is lowest. One
    that mostly occurs inside a longer phrase is left out. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's words) and ``score``.

    Repeated rows count each time; null and empty texts add nothing, and rows
    without a language count as ``und``. Other columns are ignored.
    """
    counts, totals = frequent_phrases(spark, docs, lang_col, text_col, least_count, bucket_suffixes)
    candidates = counts.where("words > 1")
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))) \
        .select("*", _piece("1", "k").alias("head"), _piece("k + 1", "words - k").alias("rest")) \
        .join(part("head", "l"), ["lang", "head"]).join(part("rest", "r"), ["lang", "rest"]) \
        .withColumn("score", F.expr(f"cast(a as decimal(20, 0)) * {SCORE_SCALE} div (cast(l as decimal(20, 0)) + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inside = counts.where("words > 2").withColumn("size", F.explode(F.expr("sequence(2, words - 1)"))) \
        .withColumn("at", F.explode(F.expr("sequence(1, words - size + 1)"))) \
        .groupBy("lang", _piece("at", "size").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(f"longer is null or longer * 100 < a * {COVERED_PERCENT}")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    sizes = spark.createDataFrame(list(totals.items()), "lang string, n bigint")
    return kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(sizes, "lang") \
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
