"""Quality rules: counts over a whole text, and how much its n-grams resemble trusted text.

Every word unigram and bigram is counted in trusted documents and in the whole
corpus, in hash buckets whose number grows with the corpus. A document's score
is its mean log-likelihood ratio between the two. Only n-grams that trusted
texts avoid count: those common enough to be expected there which are seldom or
never found. The chance differences of all others would drown them. Every
document is judged by the same limit, taken from the usual spread of held-out
trusted ones, which doesn't depend on how many there are.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkcast.llm.blocks import release_memory, stored
from parkcast.llm.text import SPACED, Texts, Words, byte_class, covered, mix, slices, span_hash, split_words, texts_of, word_hashes, word_windows
from parkcast.llm.trusted import trusted_ids, with_role
from parkcast.session import table_path

#: Occurrences of n-grams for each bucket that counts them; a bucket tells 2**32 n-grams apart.
BUCKET_GRAMS = 4_000_000
#: Distinct n-grams that a task gathers before it hands them on.
GATHERED = 2_000_000
#: An n-gram is avoided if trusted texts were to have it this often at least, and have at most this share of that.
EXPECTED, AVOIDED_SHARE = 4, 0.3
#: The limit lies this many usual spreads (from the median to the lowest tenth) below the held-out median.
SPREADS = 4
#: Least spread, for tables in which hardly any held-out text has an avoided n-gram.
LEAST_SPREAD = 0.002
#: N-grams of average score that are added to each document, so that a few words can't decide.
PRIOR_NGRAMS = 60
#: Fewest words, and highest percentage of words in repeated windows, that a text may have.
MIN_WORDS, MAX_REPEATED_PERCENT, REPEAT_WINDOW = 20, 30, 8

_NOT_LINE_END = byte_class((0x0A, 0x0A))
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _features(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every word and of every pair of neighbouring words."""
    at, pairs = word_windows(hashes, words, 2)
    owner = words.owner
    return np.concatenate((hashes, mix(pairs))), np.concatenate((owner, owner[at]))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """N-grams of each slice, and whether each stands in a trusted training text."""
    for batch in batches:
        for part in slices(batch):
            texts = texts_of(part["text"])
            words = split_words(texts)
            grams, owner = _features(words, word_hashes(texts, words))
            yield grams, (np.array(part["role"].to_pylist()) == "train")[owner]


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    corpus = trusted = 0
    for grams, train in _parts(batches):
        corpus, trusted = corpus + len(grams), trusted + int(train.sum())
    yield pa.record_batch([pa.array([corpus]), pa.array([trusted])], ["corpus", "trusted"])


def _merge(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Distinct n-grams in order, with the sums of their two counts."""
    grams, *counts = (np.concatenate(x) for x in zip(*parts))
    distinct, inverse = np.unique(grams, return_inverse=True)
    return distinct, *(np.bincount(inverse, x, len(distinct)).astype(np.int64) for x in counts)


def _squeeze(grams: np.ndarray, corpus: np.ndarray, trusted: np.ndarray) -> bytes:
    """N-grams of a bucket and their counts in about three bytes each."""
    low = (grams & np.uint64(0xFFFFFFFF)).astype(np.int64)
    order = np.argsort(low)
    # Bytes of equal weight stand together, which leaves long runs of equal ones.
    columns = np.stack([np.diff(low[order], prepend=0), corpus[order], trusted[order]]).astype("<u4")
    return zlib.compress(np.ascontiguousarray(columns.view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unsqueeze(payload: bytes) -> tuple[np.ndarray, ...]:
    raw = np.frombuffer(zlib.decompress(payload), np.uint8)
    steps, corpus, trusted = np.ascontiguousarray(raw.reshape(4, -1).T).view("<u4").reshape(3, -1).astype(np.int64)
    return np.cumsum(steps), corpus, trusted


def _bucket(grams: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each n-gram by the upper half of its hash; it rises with the hash."""
    return ((grams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def likelihood_ratios(docs: DataFrame) -> tuple[DataFrame, int]:
    """Log-ratio of an n-gram's frequency in trusted training texts and in all texts, for n-grams that trusted texts avoid.

    Returns a table of ``bucket``, ``low`` (the lower half of the hash) and ``ratio``, which has
    no rows without trusted text, and the number of buckets.
    """
    docs = docs.select("text", "role")
    sizes = docs.mapInArrow(_sizes, "corpus long, trusted long").agg(F.sum("corpus"), F.sum("trusted")).first()
    corpus_size, trusted_size = (x or 0 for x in sizes)
    buckets = 1 + corpus_size // BUCKET_GRAMS
    share = trusted_size / max(1, corpus_size)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            grams, corpus, trusted = _merge(parts)
            numbers, starts = np.unique(_bucket(grams, buckets), return_index=True)
            spans = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(grams)])]
            payloads = [_squeeze(grams[x], corpus[x], trusted[x]) for x in spans]
            return pa.record_batch([pa.array(numbers), pa.array(payloads, pa.binary())], ["bucket", "payload"])

        parts, held = [], 0
        for grams, train in _parts(batches):
            parts.append(_merge([(grams, np.ones(len(grams)), train)]))
            held += len(parts[-1][0])
            if held > GATHERED:
                parts = [_merge(parts)]
                held = len(parts[0][0])
                if held > GATHERED // 2:
                    yield packed()
                    parts, held = [], 0
        if parts:
            yield packed()
        release_memory()

    def compare(table: pa.Table) -> pa.Table:
        low, corpus, trusted = _merge([_unsqueeze(x) for x in table["payload"].to_pylist()])
        usual = corpus * share
        avoided = (usual >= EXPECTED) & (trusted <= AVOIDED_SHARE * usual)
        ratio = np.log((trusted[avoided] + share) / (corpus[avoided] + 1) / share)
        number = np.full(len(ratio), table["bucket"][0].as_py())
        release_memory()
        return pa.table({"bucket": number, "low": low[avoided], "ratio": ratio})

    schema = "bucket long, low long, ratio double"
    if not trusted_size:
        return docs.sparkSession.createDataFrame([], schema), buckets
    sent = docs.mapInArrow(send, "bucket long, payload binary")
    return stored(sent.groupBy("bucket").applyInArrow(compare, schema), "likelihood-ratios"), buckets


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values)))[offsets])


def _repeated_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lines = split_words(texts, _NOT_LINE_END)
    letters = np.concatenate(([0], np.cumsum(SPACED[texts.data])))
    full = letters[lines.ends] > letters[lines.starts]
    owner = lines.owner[full]
    hashes = span_hash(texts.byte_sums(), lines.starts[full], lines.ends[full])
    _, first = np.unique(mix(hashes + owner.astype(np.uint64)), return_index=True)
    n = len(texts.offsets) - 1
    return np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n)


def _repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Words in windows that their text has more than once."""
    at, windows = word_windows(hashes, words, REPEAT_WINDOW)
    _, inverse, counts = np.unique(mix(windows + words.owner[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    at = at[counts[inverse] > 1]
    return _per_text(covered(at, at + REPEAT_WINDOW, len(hashes)), words.first)


def ratio_lookup(ratios: DataFrame, buckets: int) -> Callable[[np.ndarray], np.ndarray]:
    """Give every task the ratios; the n-grams that it lacks have 0."""
    rows = ratios.toArrow()
    keys = rows["bucket"].to_numpy().astype(np.uint64) << np.uint64(32) | rows["low"].to_numpy().astype(np.uint64)
    order = np.argsort(keys)
    # One more key that no n-gram has stands behind the last.
    table = np.append(keys[order], ~np.uint64(0)), np.append(rows["ratio"].to_numpy()[order], 0.0)
    sent = ratios.sparkSession.sparkContext.broadcast(table)

    def look_up(grams: np.ndarray) -> np.ndarray:
        keys, values = sent.value
        wanted = _bucket(grams, buckets).astype(np.uint64) << np.uint64(32) | grams & np.uint64(0xFFFFFFFF)
        at = np.searchsorted(keys, wanted)
        return np.where(keys[at] == wanted, values[at], 0.0)

    return look_up


def mean_ratio(words: Words, hashes: np.ndarray, ratio_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Length-normalised log-likelihood ratio of each text."""
    grams, owner = _features(words, hashes)
    texts = len(words.first) - 1
    return np.bincount(owner, ratio_of(grams), texts) / (np.bincount(owner, minlength=texts) + PRIOR_NGRAMS)


def lowest_usual(score: str) -> Column:
    """The limit on ``score`` from those of held-out trusted texts; null without any."""
    low, middle = F.percentile(score, F.lit(0.1)), F.percentile(score, F.lit(0.5))
    return middle - SPREADS * F.greatest(middle - low, F.lit(LEAST_SPREAD))


def measure(docs: DataFrame, ratio_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Add the counts and ``score``, the length-normalised log-likelihood ratio, to every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = texts_of(part["text"])
                words = split_words(texts)
                hashes = word_hashes(texts, words)
                characters = (texts.data & 0xC0 != 0x80) & SPACED[texts.data]
                found = [
                    np.diff(words.first),
                    _per_text(characters, texts.offsets),
                    _per_text(_SYMBOL[texts.data], texts.offsets),
                    _repeated_lines(texts),
                    _repeated_words(words, hashes),
                ]
                columns = [*part.columns, *(pa.array(x.astype(np.int64)) for x in found), pa.array(mean_ratio(words, hashes, ratio_of))]
                yield pa.record_batch(columns, [*part.schema.names, *_COUNTS, "score"])

    schema = T.StructType(list(docs.schema))
    for name in _COUNTS:
        schema = schema.add(name, "long")
    return docs.mapInArrow(run, schema.add("score", "double"))


def judge_by_rules(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Judge every document by counts over its whole text and by its score.

    ``docs`` has ``doc_id`` and ``text``, ``trusted`` the ids of trusted
    documents. Adds the counts, ``score``, ``base_failed`` (too few words, or
    too many in repeated windows) and ``kept``. A null or empty text has no
    words and fails. With no held-out trusted text the counts alone decide.
    """
    docs = docs.drop(*_COUNTS, "score", "base_failed", "kept")
    inputs = with_role(docs.select("doc_id", "text"), trusted)
    ratio_of = ratio_lookup(*likelihood_ratios(inputs))
    held = stored(measure(inputs.filter("role = 'held'").select("text"), ratio_of).select("n_words", "score"), "held-out-scores")
    limit = held.filter(F.col("n_words") >= MIN_WORDS).agg(lowest_usual("score")).first()[0]
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    judged = measure(docs, ratio_of).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeated)
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("score") >= F.lit(limit).cast("double"), F.lit(True)))


def rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, score and verdict of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return judge_by_rules(docs, trusted_ids(labels)).drop("text")
