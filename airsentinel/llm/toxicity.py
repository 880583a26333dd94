"""Toxicity score from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are lower-cased and folded first: characters drawn like Latin letters and digits
used as letters become those letters, everything that is no letter becomes a space. The
lexicon holds terms with a weight each, learned from labelled documents: beginnings of words,
and words of up to three letters as a whole. It also holds exception phrases, in which a term
does not count, learned from the clean documents that have a term. The summed weight of a text's matches
divided by its number of words is its density; the score is density / (density + pivot),
where the pivot is the density that separates the labelled documents best.

A null or empty text has no match and scores 0. Null ids stay null; repeated rows are
scored alike.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsentinel.session import ensure_checkpoint_dir, ship_package
from airsentinel.sources.tables import read_table

#: Characters that look like Latin letters (Cyrillic, Greek), and digits and signs used as letters.
LOOKALIKES = dict(zip("авеіјкмнорсѕтухуԁɡԛԝαβεικνορτυχ013457@$",
                      "abeijkmhopcstyxydgqwabeiknoptuxoieastas", strict=True))
#: Letters of word beginnings; shorter words are terms as a whole, with a space at the end.
SHORTEST, LONGEST = 4, 12
_COUNTS = pa.schema([("term", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])


class _Fold(dict):
    """str.translate table: look-alikes to letters, letters as they are, the rest to spaces."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        out = LOOKALIKES.get(char, char if char.isalpha() else " ")
        self[code] = out
        return out


_FOLD = _Fold()


def fold(text: str | None) -> str:
    """The text as the automaton reads it, with a space before each word and at the end."""
    return f" {(text or '').lower().translate(_FOLD)} "


@dataclass
class Lexicon:
    """Terms and their weights, phrases in which they don't count, and the pivot."""

    terms: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    pivot: float = 1.0

    def automaton(self) -> ahocorasick.Automaton | None:
        """Terms with their size and weight; exception phrases with the places of their words."""
        if not self.terms:
            return None
        matcher = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            matcher.add_word(f" {term}", (len(term) + 1, weight, ()))
        for phrase in {f" {' '.join(fold(p).split())} " for p in self.exceptions}:
            starts = tuple(i for i, char in enumerate(phrase[:-1]) if char == " ")
            matcher.add_word(phrase, (len(phrase), 0.0, starts))
        matcher.make_automaton()
        return matcher

    def matches(self, folded: str, matcher: ahocorasick.Automaton | None) -> list[tuple[int, float]]:
        """Where the words with a term begin (at the space before them), and the terms' weights."""
        found, excepted = [], set()
        for end, (size, weight, starts) in matcher.iter(folded) if matcher else ():
            at = end - size + 1
            if starts:
                excepted.update(at + i for i in starts)
            else:
                found.append((at, weight))
        return [m for m in found if m[0] not in excepted] if excepted else found

    def density(self, folded: str, matcher: ahocorasick.Automaton | None) -> float:
        found = self.matches(folded, matcher)
        return sum(weight for _, weight in found) / len(folded.split()) if found else 0.0


def _terms(word: str) -> list[str]:
    """The terms that a word has: its beginnings, or a short word as a whole."""
    return [word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)] or [f"{word} "]


def _count(batches: Iterator[pa.RecordBatch], terms: Callable[[str], set[str]]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that have each of the terms which `terms` finds in a folded text."""
    for batch in batches:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts[toxic].update(terms(fold(text)))
        found = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_pydict({"term": found, "toxic": [counts[1][t] for t in found],
                                          "clean": [counts[0][t] for t in found]}, _COUNTS)


def _all_terms(folded: str) -> set[str]:
    return {t for w in set(folded.split()) for t in _terms(w)}


def _phrases(lexicon: Lexicon) -> Callable[[str], set[str]]:
    """Finds the words with a term, each with the word before it and with the one behind it."""
    matcher = lexicon.automaton()

    def phrases(folded: str) -> set[str]:
        found = set()
        for at, _ in lexicon.matches(folded, matcher):
            end = folded.index(" ", at + 1)
            before, behind = folded.rfind(" ", 0, at) + 1, folded.find(" ", end + 1)
            if before < at:
                found.add(folded[before:end])
            if behind > end + 1:
                found.add(folded[at + 1:behind])
        return found

    return phrases


def choose_terms(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Terms that tell toxic documents from clean ones, with their log-odds as weights.

    Of nested beginnings the shortest that tells is taken, then made longer as long as it
    stays in nearly as many toxic documents, so that the entry spells out what they share.
    """
    share = toxic / (toxic + clean)
    enough = math.log(len(counts) + 1) + 2  # so that chance alone yields hardly any of them

    def tells(t: str) -> bool:
        pos, neg = counts[t]
        surprise = pos * math.log(pos / (pos + neg) / share) + (
            neg * math.log(neg / (pos + neg) / (1 - share)) if neg else 0)
        return pos / toxic > 10 * neg / clean and surprise > enough

    longer: dict[str, list[str]] = {}
    for t in counts:
        longer.setdefault(t[:-1], []).append(t)
    taken: set[str] = set()
    terms: dict[str, float] = {}
    for t in sorted(filter(tells, counts), key=lambda t: (len(t), t)):
        if any(t[:n] in taken for n in range(SHORTEST, len(t))):
            continue
        taken.add(t)
        entry = t
        while entry in longer and counts[best := max(longer[entry], key=counts.get)][0] >= 0.95 * counts[t][0]:
            entry = best
        pos, neg = counts[entry]
        terms[entry] = math.log((pos + 0.5) / (toxic + 1)) - math.log((neg + 0.5) / (clean + 1))
    return {t: w for t, w in terms.items() if w > 0}


def _density(lexicon: Lexicon):
    """A column function from text to the density of its matches."""
    @F.pandas_udf("double")
    def density(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = lexicon.automaton()
        for batch in texts:
            yield pd.Series([lexicon.density(fold(t), matcher) for t in batch], dtype="float64")

    return density


def choose_pivot(densities: list[tuple[float, int]]) -> float:
    """The density with the fewest labelled documents on its wrong side, midway in a gap."""
    ordered = sorted(densities)
    wrong = sum(1 for _, label in ordered if label == 0)  # with all above the pivot
    best, pivot, below = wrong + 1, 1.0, 0.0
    for i, (density, label) in enumerate(ordered):
        if density > below and wrong < best:
            best, pivot = wrong, (below + density) / 2 if below else density / 2
        wrong += 1 if label else -1
        below = density
        if i + 1 == len(ordered) and wrong < best:
            pivot = 2 * density or 1.0
    return pivot


def fit_lexicon(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, max_terms: int = 200_000,
                exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learn a lexicon from the texts of at most `max_rows` labelled documents.

    `docs` has doc_id and text, `labels` doc_id and toxic (0 or 1; other values are left
    out). The rows are those with the lowest hash of their id. Terms are counted on the
    executors; those in three or more toxic documents come to the driver, the `max_terms`
    most frequent at most. Two words, one of them with a term, are an exception phrase if more
    than one clean document has them and a larger share of the clean documents than of the
    toxic ones; `exceptions` are further ones. Without labelled documents of both kinds the
    lexicon is empty and every score is 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    chosen = (labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("text", "toxic").repartition(12).checkpoint())
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon()

    def counted(finder: Callable[[], Callable[[str], set[str]]]) -> DataFrame:
        return (sample.mapInArrow(lambda batches: _count(batches, finder()), "term string, toxic long, clean long")
                .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))

    counts = (counted(lambda: _all_terms).where("toxic >= 3 and toxic > clean")
              .orderBy(F.desc("toxic"), "term").limit(max_terms).toPandas())
    found = dict(zip(counts["term"], zip(counts["toxic"], counts["clean"])))
    lexicon = Lexicon(choose_terms(found, toxic, clean), list(exceptions))
    harmless = (counted(lambda: _phrases(lexicon)).where(f"clean >= 2 and clean * {toxic} > toxic * {clean}")
                .orderBy(F.desc("clean"), "term").limit(max_terms).collect())
    lexicon.exceptions += [r["term"] for r in harmless]

    rows = sample.select(_density(lexicon)("text").alias("density"), "toxic").collect()
    lexicon.pivot = choose_pivot([(r["density"], r["toxic"]) for r in rows])
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add `score_col`, from 0 to 1, to the rows; only the text decides it."""
    ship_package(docs.sparkSession)
    density = _density(lexicon)(F.col(text_col))
    return docs.withColumn(score_col, density).withColumn(
        score_col, F.col(score_col) / (F.col(score_col) + lexicon.pivot))


def held_out(id_col: str = "doc_id"):
    """The fifth of the ids that fitting leaves out, by the checksum of the id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document scored by a lexicon learned without the held-out labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out())
    scored = score_toxicity(docs, fit_lexicon(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
