"""Scoring documents for toxicity with a lexicon learned from labels.

Terms that mark toxic documents are learned from a bounded sample of labelled
documents: whole words, and word beginnings for languages that inflect.  The
terms form a trie.  Each word of a text runs through the Levenshtein automaton
of the trie's paths, which finds misspelled terms too.  A hit weighs as much as
its term was reliable in the sample, a misspelling also by how often words that
resemble the term were abuse there, and less inside quotation marks.  The score
is that of the worst stretch of text, so that long documents do not add up stray
hits.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tablecheck.llm.bpe import KNOWN, Known
from tablecheck.llm.tasks import free_name, held, require, ship_package, sliced, text_column

#: Words before and after a hit that count as its context.
CONTEXT = 50
#: A quotation mark must stand this near, on both sides, for a hit to be quoted.
QUOTED = 12
#: Share of a term's weight that a misspelling has when no sample tells it.
MISSPELLED = 0.5
IN_QUOTES = 0.25
#: Score from which a document counts as toxic.
LIMIT = 0.7

_WORD = re.compile(r"\w(?:[\w*@$!]*\w)?")
_MARK = re.compile(r"[\"“”„«»]")


@dataclass
class Node:
    """A place in the trie.  ``word`` and ``beginning`` are the weights of the
    term that ends here as a whole word or as the start of one."""

    after: dict[str, Node] = field(default_factory=dict)
    word: float = 0.0
    beginning: float = 0.0


def build_trie(terms: dict[str, float]) -> Node:
    """Trie of terms; one that ends in ``*`` stands for all words it begins."""
    root = Node()
    for term, weight in terms.items():
        node = root
        for c in term.removesuffix("*"):
            node = node.after.setdefault(c, Node())
        if term.endswith("*"):
            node.beginning = max(node.beginning, weight)
        else:
            node.word = max(node.word, weight)
    return root


def look_up(trie: Node, word: str) -> float:
    """Weight of the best term that the word is or begins with."""
    best, node = 0.0, trie
    for c in word:
        if (node := node.after.get(c)) is None:
            return best
        best = max(best, node.beginning)
    return max(best, node.word)


def misspelled_terms(trie: Node, word: str) -> Iterator[str]:
    """The whole terms at one edit from the word, and the beginnings (marked
    ``*``) at one edit from some beginning of it.

    The automaton's state is the row of edit distances between the path so far
    and each beginning of the word; a path ends where all exceed one edit.
    """
    waiting = [(trie, "", range(len(word) + 1))]
    while waiting:
        node, path, row = waiting.pop()
        for c, child in node.after.items():
            new = [row[0] + 1]
            for i, d in enumerate(word):
                new.append(min(row[i] + (c != d), row[i + 1] + 1, new[i] + 1))
            if (least := min(new)) <= 1:
                if child.word and new[-1] == 1:
                    yield path + c
                if child.beginning and least == 1:
                    yield path + c + "*"
                waiting.append((child, path + c, new))


class Matcher:
    """Weights of words by a lexicon.  Terms of five letters or more also match
    with one edit, unless the word is known to be ``harmless``; ``misspelled``
    has the share of a term's weight that counts then."""

    def __init__(self, terms: dict[str, float], harmless: frozenset[str] = frozenset(),
                 misspelled: dict[str, float] | None = None):
        self.trie, self.harmless = build_trie(terms), harmless
        shares = misspelled or {}
        self.long = {t: w * shares.get(t, MISSPELLED) for t, w in terms.items() if len(t.removesuffix("*")) >= 5}
        self.long_trie = build_trie(self.long)
        # One edit leaves the first or the second half of a term as it is.
        whole = [t for t in self.long if not t.endswith("*")]
        self.heads = {(len(t), t[:len(t) // 2]) for t in whole}
        self.tails = {(len(t), t[len(t) // 2:]) for t in whole}
        starts = [t[:-1] for t in self.long if t.endswith("*")]
        self.start_heads = tuple({t[:len(t) // 2] for t in starts})
        self.start_tails = {(len(t) // 2 + k, t[len(t) // 2:]) for t in starts for k in (-1, 0, 1)}
        self.tail_places = {(at, len(t)) for at, t in self.start_tails}

    def __call__(self, word: str) -> float:
        if exact := look_up(self.trie, word):
            return exact
        return 0.0 if word in self.harmless else max(map(self.long.__getitem__, self.resembled(word)), default=0.0)

    def resembled(self, word: str) -> list[str]:
        """The terms that the word may be a misspelling of."""
        if (any((n, word[:n // 2]) in self.heads or (n, word[n // 2 - n:]) in self.tails
                for n in range(max(5, len(word) - 1), len(word) + 2))
                or word.startswith(self.start_heads)
                or any((at, word[at:at + n]) in self.start_tails for at, n in self.tail_places)):
            return list(misspelled_terms(self.long_trie, word))
        return []


class Scorer:
    """Scores texts with a lexicon; ``harmless`` words are never taken for
    misspelled terms, and ``misspelled`` has the shares of weight of those."""

    def __init__(self, terms: dict[str, float], harmless: frozenset[str] = frozenset(),
                 misspelled: dict[str, float] | None = None):
        self.terms, self.weights = terms, Known(Matcher(terms, harmless, misspelled), KNOWN // 3)

    def score(self, text: str) -> float:
        """0 to 1: the chance that some stretch of the text is abusive."""
        if not self.terms:
            return 0.0
        text = text.lower()
        weights = self.weights
        words = _WORD.findall(text)
        found = {w for w in set(words) if weights[w]}
        if not found:
            return 0.0
        hits = [(i, weights[w]) for i, w in enumerate(words) if w in found]
        if _MARK.search(text):
            hits = self._quoted(text, hits)
        # Sums of log(1 - weight): a stretch is clean if none of its hits is meant.
        sums = [0.0, *accumulate(math.log1p(-w) for _, w in hits)]
        start, least = 0, 0.0
        for k, (i, _) in enumerate(hits, 1):
            while hits[start][0] < i - CONTEXT:
                start += 1
            least = min(least, sums[k] - sums[start])
        return -math.expm1(least)

    @staticmethod
    def _quoted(text: str, hits: list[tuple[int, float]]) -> list[tuple[int, float]]:
        """The hits with less weight for those between quotation marks."""
        places = [m.start() for m in _WORD.finditer(text)]
        marks = [m.start() for m in _MARK.finditer(text)]
        out, k = [], 0
        for i, w in hits:
            while k < len(marks) and marks[k] < places[i]:
                k += 1
            opened = k % 2 == 1 and marks[k - 1] >= places[max(0, i - QUOTED)] - 1
            closed = k < len(marks) and (i + QUOTED >= len(places) or marks[k] <= places[i + QUOTED])
            out.append((i, w * IN_QUOTES if opened and closed else w))
        return out


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per word and word beginning (marked ``*``), by label."""
    counts = {0: Counter(), 1: Counter()}
    for batch in sliced(batches):
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = set(_WORD.findall(text.lower()))
            counts[toxic].update(words)
            counts[toxic].update({w[:n] + "*" for w in words for n in range(3, min(len(w), 9))})
        if sum(map(len, counts.values())) > 500_000:
            yield _counted(counts)
    yield _counted(counts)


def _counted(counts: dict[int, Counter]) -> pa.RecordBatch:
    rows = [(t, y, n) for y, c in counts.items() for t, n in c.items()]
    for c in counts.values():
        c.clear()
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.string()),
         pa.array([r[2] * r[1] for r in rows], pa.int64()),
         pa.array([r[2] * (1 - r[1]) for r in rows], pa.int64())], ["term", "toxic", "clean"])


def choose_terms(counted: list[tuple[str, int, int]], share: float, tried: int) -> dict[str, float]:
    """The lexicon from (term, uses in toxic documents, uses in clean ones):
    terms whose presence in toxic documents chance does not explain, given how
    many terms were ``tried`` and the toxic ``share`` of documents.  A word
    beginning is left out where longer terms cover nearly all of its uses, and
    a term where a beginning in the lexicon covers it."""
    least = math.log(max(tried, 1)) + 3

    def reliable(toxic: int, clean: int) -> float:
        """The weight of a term with such uses, 0 if they don't bear it out."""
        weight = (toxic + 0.5) / (toxic + clean + 0.55)
        return weight if weight >= 0.95 and toxic * math.log(weight / share) >= least else 0.0

    terms: dict[str, float] = {}
    covered: Counter[str] = Counter()  # uses of accepted terms, by their beginnings
    found = [(10 * clean - toxic, t.endswith("*"), -len(t), t, toxic, clean)
             for t, toxic, clean in counted if reliable(toxic, clean)]
    for *_, term, toxic, clean in sorted(found):
        plain = term.removesuffix("*")
        beginnings = [plain[:n] for n in range(1, len(plain) + 1)]
        weight = reliable(toxic - covered[plain], clean)
        if weight and not any(x + "*" in terms for x in beginnings):
            terms[term] = weight
            for x in beginnings:
                covered[x] += toxic
    return terms


def _uses(candidates: frozenset[str]):
    """Each use of a candidate with a hash of the words around it, so that
    copies of one document count once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = []
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = ["", *_WORD.findall(text.lower()), ""]
                for i, w in enumerate(words[1:-1], 1):
                    for t in (w, *(w[:n] + "*" for n in range(3, min(len(w), 9)))):
                        if t in candidates:
                            rows.append((t, f"{words[i - 1]} {words[i + 1]}", toxic))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.string(), pa.int32()))],
                ["term", "around", "toxic"])
    return run


def weigh_misspellings(terms: dict[str, float], alike: list[tuple[str, list[str], int, int]],
                       ) -> tuple[frozenset[str], dict[str, float]]:
    """The harmless words, and the share of each term's weight that a
    misspelling of it has, from (word, terms it resembles, toxic documents,
    clean documents).

    Words of clean documents are harmless, so only a word new to them can count
    as a misspelling.  One that a single clean document has would be new if
    that document were not in the sample: it shows how often chance resembles
    the term.
    """
    uses = {t: [0, 0] for t in terms}
    for _, resembled, toxic, clean in alike:
        for t in resembled:
            uses[t][0] += toxic if clean == 0 else 0
            uses[t][1] += clean == 1
    return (frozenset(word for word, _, _, clean in alike if clean),
            {t: (toxic + 0.5) / (toxic + clean + 0.55) for t, (toxic, clean) in uses.items()})


def choose_labelled(labels: DataFrame, toxic: int, clean: int) -> DataFrame:
    """At most ``toxic`` and ``clean`` documents with that label, the first by a
    hash of the id.  Every task reduces its rows to so many before they meet."""
    known = (labels.where("doc_id is not null and toxic in (0, 1)")
             .groupBy("doc_id").agg(F.min("toxic").cast("int").alias("toxic"),
                                    F.max("toxic").cast("int").alias("most"))
             .where("toxic = most").select("doc_id", "toxic"))
    first = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
             for label, n in ((1, toxic), (0, clean))]
    return first[0].unionAll(first[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame, toxic: int = 1_000, clean: int = 2_000,
                  ) -> tuple[dict[str, float], frozenset[str], dict[str, float]]:
    """The lexicon, the words that only look like misspelled terms and the
    shares of weight of misspellings, from at most ``toxic`` and ``clean``
    labelled documents, taken by a hash of the id.
    Labels that are null or contradict each other are left out, and equal texts
    with the same label count once."""
    chosen = choose_labelled(labels, toxic, clean).toPandas()
    if not chosen.toxic.any():
        return {}, frozenset(), {}
    sample = docs.sparkSession.createDataFrame(chosen, "doc_id long, toxic int")
    texts = (docs.select("doc_id", text_column(docs).alias("text"))
             .join(F.broadcast(sample), "doc_id").select("text", "toxic")
             .distinct()).persist()  # at most toxic + clean
    counted = (texts.mapInArrow(_beginnings, "term string, toxic long, clean long")
               .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               ).persist()
    tried = counted.count()
    strong = counted.where("toxic >= 3 and toxic >= 9 * clean").select("term").collect()
    used = (texts.mapInArrow(_uses(frozenset(r.term for r in strong)), "term string, around string, toxic int")
            .distinct().groupBy("term").agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))))
    share = texts.agg(F.avg("toxic")).first()[0]
    terms = choose_terms([tuple(r) for r in used.collect()], share, tried)

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(terms)
        for b in batches:
            found = [[] if look_up(matcher.trie, t) else matcher.resembled(t) for t in b.column("term").to_pylist()]
            b = pa.RecordBatch.from_arrays([b.column("term"), pa.array(found, pa.list_(pa.string())),
                                            b.column("toxic"), b.column("clean")],
                                           ["term", "resembled", "toxic", "clean"])
            yield b.filter(pa.array(map(bool, found), pa.bool_()))

    words = counted.where(~F.col("term").endswith("*")).select("term", "toxic", "clean")
    found = words.mapInArrow(alike, "term string, resembled array<string>, toxic long, clean long").collect()
    counted.unpersist()
    texts.unpersist()
    return terms, *weigh_misspellings(terms, [tuple(r) for r in found])


def _score(terms: dict[str, float], harmless: frozenset[str], misspelled: dict[str, float], text: str, score: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = ("scorer", frozenset(terms.items()), harmless, frozenset(misspelled.items()))
        scorer = held(key, lambda: Scorer(terms, harmless, misspelled))
        for batch in sliced(batches, text):
            scores = [scorer.score(t) for t in batch.column(text).to_pylist()]
            yield batch.set_column(batch.schema.get_field_index(text), score, pa.array(scores, pa.float64()))
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, score: str = "score") -> DataFrame:
    """The rows of ``docs`` with a column ``score`` from 0 to 1, higher where
    the text is likelier toxic.

    The lexicon is learned from ``labels`` (``doc_id``, ``toxic``) of documents
    that are not ``held_out``, an expression over ``doc_id``.  Null and empty
    texts score 0, and so does every text when no toxic example is given.  A
    long text scores as its worst stretch does, and repeated rows score alike.
    A column named like the score is replaced; others stay as they are.
    """
    require(docs, "doc_id", "text")
    require(labels, "doc_id", "toxic")
    ship_package(docs.sparkSession)
    known = labels.where(~F.coalesce(held_out, F.lit(True)))
    lexicon = learn_lexicon(docs, known)
    rest, text = docs.drop(score), free_name(docs, "scored_text")
    fields = StructType([*rest.schema.fields, StructField(score, DoubleType())])
    return docs.select(*[F.col(f"`{c}`") for c in rest.columns], text_column(docs).alias(text)).mapInArrow(
        _score(*lexicon, text, score), fields)


def held_out_third() -> Column:
    """The third of the documents that no lexicon learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with those held out from learning marked."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = score_toxicity(docs.select("doc_id", "text"), labels, held_out_third())
    return scored.select("doc_id", F.coalesce(held_out_third(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= LIMIT).cast("int").alias("predicted"))
