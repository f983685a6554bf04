"""Toxicity scores for texts whose insults may be disguised.

Disguised words (``1d10t``, ``s t u p i d``, ``stuuupid``) are restored first.
Every suspicious word becomes a lattice of the letters each character may stand
for, and the Viterbi path under a character trigram model of the whole corpus is
the restored word.  Between spaced letters the lattice also holds the ends of
words.  The restored text is then scored by terms (words, and beginnings that
several words share) learned from labelled texts.  A word with letters written
twice (``stuupid``) also counts as the term it becomes without them, unless clean
texts spell it so.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabletext.llm.arrays import text_slices
from tabletext.session import checkpoint_root
from tabletext.sources.tables import read_table

# Labelled texts that a model is fitted on, at most.
MAX_LABELLED = 20_000
# Toxic texts that must support a term.
MIN_SUPPORT = 4

# Letters that a digit or symbol may stand for.
LEET = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
STAND_IN_COST, DROP_REPEAT_COST, KEEP_THIRD_COST = 1.0, 1.5, 2.0
# Cost of one more word in a run of spaced letters, how much dearer than the cheapest a reading may be, and letters in such a word at most.
WORD_COST, UNSURE, LONGEST_SPACED = 1.0, 12.0, 30
PREFIXES = range(3, 10)
# A term must stand in more toxic texts than this many times its clean ones.
PRECISION = 2
# Terms this precise count even where others explain their texts, if no other term stands beside them in this share.
SURE_PRECISION, BESIDE = 20, 0.9

_SYMBOLS = re.escape("".join(LEET))
_SPACED = re.compile(r"(?<!\S)[a-z0-9@$!](?:[ .\-_*][a-z0-9@$!]){3,}(?![^\s.,;:!?])")
_SUSPECT = re.compile(
    rf"[a-z][{_SYMBOLS}]|[{_SYMBOLS}][a-z]|[a-z]{{2}}[0-9]+(?![^\s.,;:!?])|aaa|bbb|ccc|ddd|eee|fff|ggg|hhh|"
    r"iii|jjj|kkk|lll|mmm|nnn|ooo|ppp|qqq|rrr|sss|ttt|uuu|vvv|www|xxx|yyy|zzz"
)
_NO_GAPS = str.maketrans("", "", " .-_*")
_LONG_REPEAT = re.compile(r"(.)\1{3,}")
_WORD = re.compile(r"[^\W\d_]+")
# Letters that no digit or symbol joins to others: plain words beside a disguised one, or before a price or footnote sign.
_PLAIN = re.compile(rf"(?<![^\W_])(?<![{_SYMBOLS.replace('!', '')}])[^\W\d_]+(?![^\W\d_]|[{_SYMBOLS}0-9]+[^\W\d_])")
# ASCII characters other than letters, as spaces.
_GAPS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))

_SYMBOL_COUNT = 28  # word edge, a to z, any other letter
_CLASSES = np.zeros(256, np.int64)
_CLASSES[0x80:] = 27
_CLASSES[ord("a") : ord("z") + 1] = _CLASSES[ord("A") : ord("Z") + 1] = np.arange(1, 27)


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_SYMBOL_COUNT**3, np.int64)
    for batch in batches:
        for _, offsets, data in text_slices(batch.column(0)):
            c = np.concatenate([[0, 0], np.insert(_CLASSES[data], offsets[1:], 0), [0]])  # an edge after every text
            total += np.bincount((c[:-2] * _SYMBOL_COUNT + c[1:-1]) * _SYMBOL_COUNT + c[2:], minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["trigram", "n"])


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Cost (negative log probability) of each letter after two others, from every text of ``docs``.

    At most 28**3 sums reach the driver, whatever the corpus size.
    """
    counts = docs.select(text).mapInArrow(_trigrams, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    total = np.zeros(_SYMBOL_COUNT**3)
    for trigram, n in counts.collect():
        total[trigram] = n
    total = total.reshape(_SYMBOL_COUNT, _SYMBOL_COUNT, _SYMBOL_COUNT)
    pairs = total.sum(0) + 0.5
    backed = pairs / pairs.sum(1, keepdims=True)  # letter after one other
    return -np.log((total + 5 * backed[None]) / (total.sum(2, keepdims=True) + 5))


def restore(word: str, cost: np.ndarray) -> str:
    """The likeliest plain spelling of a lower-case word.

    The lattice gives each character its readings: itself, the letters it may
    stand for, or nothing for a repeated letter.  Paths that end in the same two
    letters compete; only the cheapest goes on.
    """
    return _restored(word, cost)[0]


def _restored(word: str, cost: np.ndarray) -> tuple[str, str]:
    """The likeliest plain spelling, and the same with every repeated letter kept."""
    *_, (_, *spellings) = _readings(word, cost)
    return tuple(spellings)


def _readings(word: str, cost: np.ndarray) -> Iterator[tuple[float, str, str]]:
    """After every character, what the word costs if it ends there, and its two spellings (see :func:`_restored`)."""
    paths = {(0, 0): (0.0, "", "")}
    run = 0
    for i, ch in enumerate(word):
        run = run + 1 if i and word[i - 1] == ch else 1
        readings = [(letter, STAND_IN_COST) for letter in LEET.get(ch, "")]
        if ch.isalpha():
            readings = [(ch, KEEP_THIRD_COST if run > 2 else 0.0)]
            if run > 1:
                readings.append(("", DROP_REPEAT_COST if run == 2 else 0.0))
        following: dict[tuple[int, int], tuple[float, str, str]] = {}
        for (a, b), (so_far, spelled, whole) in paths.items():
            for letter, extra in readings or [("", 0.0)]:
                c = (ord(letter) - 96 if "a" <= letter <= "z" else 27) if letter else b
                price = so_far + extra + (cost[a, b, c] if letter else 0.0)
                state = (b, c) if letter else (a, b)
                if state not in following or price < following[state][0]:
                    following[state] = (price, spelled + letter, whole + (letter or (ch if ch.isalpha() else "")))
        paths = following
        yield min((so_far + cost[a, b, 0], *spellings) for (a, b), (so_far, *spellings) in paths.items())


def spaced_words(run: str, cost: np.ndarray) -> list[str]:
    """The words that single letters with gaps between them may spell: ``a s t u p i d`` holds ``stupid``.

    Every gap is nothing or the end of a word.  A word counts if the cheapest
    way to read the whole run with it costs at most ``UNSURE`` more than the
    cheapest way of all, for letters alone rarely tell where words begin.
    """
    letters = _LONG_REPEAT.sub(r"\1\1\1", run.translate(_NO_GAPS))
    n = len(letters)
    words = [(i, i + k, price + WORD_COST, *spellings) for i in range(n) for k, (price, *spellings) in enumerate(_readings(letters[i : i + LONGEST_SPACED], cost), 1)]
    before, after = [0.0] + [np.inf] * n, [np.inf] * n + [0.0]
    for i, j, price, *_ in words:  # by their first letter
        before[j] = min(before[j], before[i] + price)
    for i, j, price, *_ in reversed(words):
        after[i] = min(after[i], price + after[j])
    likely = (spellings for i, j, price, *spellings in words if j > i + 2 and before[i] + price + after[j] <= before[n] + UNSURE)
    return list(dict.fromkeys(word for spellings in likely for word in spellings))


def spellings(word: str, cost: np.ndarray) -> str:
    """What a suspicious word, or a run of spaced letters, may say, as words with spaces between."""
    if _SPACED.fullmatch(word):
        return " ".join(spaced_words(word, cost))
    return " ".join(dict.fromkeys([*_restored(word, cost), *_PLAIN.findall(word)]))


# Kinds of bytes, to find the few texts with a disguised word.
_LETTER, _DIGIT, _STAND_IN, _GAP = 1, 2, 4, 8
_KINDS = np.zeros(256, np.uint8)
_KINDS[ord("a") : ord("z") + 1] = _KINDS[ord("A") : ord("Z") + 1] = _LETTER
_KINDS[ord("0") : ord("9") + 1] = _DIGIT
_KINDS[[ord(c) for c in LEET]] |= _STAND_IN
_KINDS[[ord(c) for c in " .-_*\n"]] |= _GAP


def maybe_disguised(column: pa.Array) -> np.ndarray:
    """False for texts that :func:`restored_text` would only lower-case."""
    found = np.zeros(len(column), bool)
    for first, offsets, data in text_slices(column):
        kind = np.append(_KINDS[data], np.zeros(8, np.uint8))
        low = np.append(data | 0x20, np.zeros(8, np.uint8))
        n = len(data)
        letter = (kind & (_LETTER | _STAND_IN | _DIGIT)) > 0
        gap = (kind & _GAP) > 0
        mark = (kind[:n] & _STAND_IN > 0) & (kind[1 : n + 1] & _LETTER > 0)
        mark |= (kind[:n] & _LETTER > 0) & (kind[1 : n + 1] & _STAND_IN > 0)
        mark |= (kind[:n] & _LETTER > 0) & (kind[1 : n + 1] & _DIGIT > 0)
        mark |= (low[:n] == low[1 : n + 1]) & (low[:n] == low[2 : n + 2]) & (kind[:n] & _LETTER > 0)
        single = letter[:-1] & gap[1:]
        mark |= single[:n] & single[2 : n + 2] & single[4 : n + 4] & letter[6 : n + 6]
        found[first + np.searchsorted(offsets, np.flatnonzero(mark), "right") - 1] = True
    return found


def restored_text(text: str, restored: Callable[[str], str]) -> str:
    """Lower-case ``text`` with every suspicious word replaced by ``restored(word)``."""
    text = _SPACED.sub(lambda m: restored(m[0]), text.lower())
    words = (w.lstrip(".,;:?").rstrip(".,;:!?") for w in text.split())
    return " ".join(restored(w) if _SUSPECT.search(w) else w for w in words)


def restored_words(column: pa.Array, cost: np.ndarray) -> Iterator[set[str]]:
    """The distinct words of each text after restoring."""
    restored = lru_cache(1 << 16)(lambda word: spellings(word, cost))
    for text, disguised in zip(column, maybe_disguised(column)):
        text = text.as_py() or ""
        text = restored_text(text, restored) if disguised else text.lower()
        pieces = set(text.encode().translate(_GAPS).decode().split())
        odd = {w for w in pieces if not w.isalpha()}
        yield (pieces - odd).union(*map(_WORD.findall, odd)) if odd else pieces


def terms(words: set[str]) -> set[str]:
    """Words, and beginnings that several of them share: ``ab**`` for two or more, ``ab***`` for three or more."""
    found = set(words)
    for k in PREFIXES:
        found |= shared_beginnings(w[:k] for w in words if len(w) >= k)
    return found


def shared_beginnings(beginnings: Iterable[str]) -> set[str]:
    count = Counter(beginnings)
    return {b + "**" for b, n in count.items() if n > 1} | {b + "***" for b, n in count.items() if n > 2}


def without_repeats(known: Iterable[str], everyday: Collection[str] = ()) -> Callable[[str], list[str]]:
    """Tells which ``known`` words a word becomes when some of its repeated letters go; ``everyday`` words are left as they are."""
    same_letters = defaultdict(list)
    for term in known:
        letters, times = _runs(term)
        same_letters[letters].append((times, term))

    @lru_cache(1 << 16)
    def found(word: str) -> list[str]:
        letters, times = _runs(word)
        if len(letters) == len(word) or word in everyday:
            return []
        return [term for fewer, term in same_letters.get(letters, ()) if term != word and all(a <= b for a, b in zip(fewer, times))]

    return found


def _runs(word: str) -> tuple[str, list[int]]:
    """The letters of a word without repeats, and how often each is written."""
    runs = [(letter, len(list(same))) for letter, same in groupby(word)]
    return "".join(letter for letter, _ in runs), [n for _, n in runs]


def _repeating_words(cost: np.ndarray, known: frozenset[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = without_repeats(known)
        for batch in batches:
            found = [[w for w in words if plain(w)] for words in restored_words(batch.column("text"), cost)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))], names=["toxic", "words"])

    return run


def everyday_spellings(labelled: DataFrame, cost: np.ndarray, terms: Iterable[str]) -> frozenset[str]:
    """Words like ``looser`` that only look like a term with a letter too many: more clean than toxic texts have them."""
    known = frozenset(t for t in terms if t[-1] != "*")
    found = labelled.select("text", F.col("toxic").cast("long").alias("toxic")).mapInArrow(_repeating_words(cost, known), "toxic long, words array<string>")
    more_clean = found.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum(1 - 2 * F.col("toxic")).alias("n"))
    return frozenset(r[0] for r in more_clean.where("n > 0").select("word").collect())


def _term_counts(cost: np.ndarray, known: frozenset[str] | None = None):
    """How many texts have each term, per batch; only of ``known`` terms if given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for words in restored_words(batch.column(0), cost):
                found.update(terms(words) if known is None else terms(words) & known)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], names=["term", "n"])

    return run


def _terms_of_each(cost: np.ndarray, known: frozenset[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(terms(words) & known) for words in restored_words(batch.column(0), cost)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], names=["found"])

    return run


def _lasting(term: np.ndarray, text: np.ndarray, clean_texts: np.ndarray, least: int) -> Iterator[int]:
    """Terms of at least ``least`` toxic texts and hardly any clean one that keep changing company."""
    toxic_texts = np.bincount(term, minlength=len(clean_texts))
    for t in np.flatnonzero((toxic_texts >= least) & (toxic_texts >= SURE_PRECISION * clean_texts)).tolist():
        has = np.zeros(text.max() + 1, bool)
        has[text[term == t]] = True
        beside = np.bincount(term[has[text]], minlength=len(clean_texts))
        beside[t] = 0
        if beside.max() < BESIDE * toxic_texts[t]:
            yield t


def learn_terms(labelled: DataFrame, cost: np.ndarray, *, min_support: int = MIN_SUPPORT) -> dict[str, float]:
    """Toxic terms and how likely a text with the term is toxic, from ``labelled (text, toxic)``.

    Terms are chosen one after another, each for the toxic texts that no
    earlier term explains.  Words that merely stand beside an insult, as in
    copies of one toxic text, thus explain nothing new and are left out.
    Insults that mostly come together would be left out too, so terms that
    hardly any clean text has are added unless they always have the same company.
    ``labelled`` must be of bounded size.
    """
    toxic, clean = (labelled.where(F.col("toxic") == label).select("text") for label in (1, 0))

    def counts(texts: DataFrame, known: frozenset[str] | None, least: int) -> dict[str, int]:
        found = texts.mapInArrow(_term_counts(cost, known), "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
        return dict(tuple(r) for r in found.where(F.col("n") >= least).collect())

    support = counts(toxic, None, min_support)
    in_clean = counts(clean, frozenset(support), 1)
    names = sorted(t for t, n in support.items() if n > PRECISION * in_clean.get(t, 0))
    number = {t: i for i, t in enumerate(names)}
    clean_texts = np.array([in_clean.get(t, 0) for t in names])
    length = np.array([len(t) for t in names])
    rows = [[number[t] for t in r[0]] for r in toxic.mapInArrow(_terms_of_each(cost, frozenset(names)), "found array<string>").collect()]
    term = np.array([t for r in rows for t in r], int)
    text = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    chosen = set(_lasting(term, text, clean_texts, 2 * min_support))
    while len(term):
        gain = np.bincount(term, minlength=len(names)) - PRECISION * clean_texts
        best = int(np.lexsort((length, gain))[-1])
        if gain[best] < min_support:
            break
        chosen.add(best)
        left = ~np.isin(text, text[term == best])
        term, text = term[left], text[left]
    return {names[t]: (support[names[t]] + 0.5) / (support[names[t]] + clean_texts[t] + 1) for t in sorted(chosen)}


def _scores(cost: np.ndarray, weights: dict[str, float], everyday: frozenset[str], base: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = {t for t in weights if t[-1] != "*"}
        plain = without_repeats(whole, everyday)
        starts = {k: {b for t in weights if t[-1] == "*" and len(b := t.rstrip("*")) == k} for k in PREFIXES}
        for batch in batches:
            score, evidence = [], []
            for words in restored_words(batch.column("text"), cost):
                found = (words & whole).union(*map(plain, words))
                for k, known in starts.items():
                    if known:
                        found |= shared_beginnings(w[:k] for w in words if w[:k] in known) & weights.keys()
                clean = 1 - base
                for t in found:
                    clean *= 1 - weights[t]
                score.append(1 - clean)
                evidence.append(sorted(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(score, pa.float64()), pa.array(evidence, pa.list_(pa.string()))],
                names=["doc", "score", "evidence"],
            )

    return run


def scored(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, ``score``, how toxic its text is from 0 to 1, and ``evidence``, the terms that say so.

    ``labels (doc_id, toxic)`` are the ones to learn from; NULLs are ignored and
    a document labelled twice is toxic if either label says so.  At most
    ``max_labelled`` labelled documents, chosen by a hash of their id, are
    used; the character model reads every document.  NULL and empty texts score
    low.  Only the text enters a score.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    cost = character_model(texts)
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("long")).alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    labelled = texts.join(F.broadcast(sample), "doc_id").select("text", "toxic")  # at most max_labelled small rows
    checkpoint_root(docs.sparkSession)
    labelled = labelled.checkpoint()  # read several times
    weights = learn_terms(labelled, cost)
    everyday = everyday_spellings(labelled, cost, weights)
    whole = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
    schema = T.StructType([whole.schema["doc"], T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(T.StringType()))])
    return whole.mapInArrow(_scores(cost, weights, everyday, base=0.02), schema)


def without_toxic(docs: DataFrame, labels: DataFrame, *, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    return scored(docs, labels).where(F.col("score") < threshold).select("doc.*")


def held_out(share: int = 5, rest: int = 0) -> Column:
    """Documents kept out of learning: every ``share``-th by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % share == rest, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of documents that are not held out."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scored(docs, labels).select("doc.doc_id", "score", "evidence").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )
