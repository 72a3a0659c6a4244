"""A toxicity classifier trained on the votes of simple rules, and on known labels where there are any.

Many weak voters look at each text: word lists of insults and threats in four languages, patterns of
their use, ways of writing that go with a quarrel, and signs of a clean text. A generative label model estimates from the votes on all documents
how often texts are toxic, how each voter behaves on either kind, and which voters repeat each other; its
posterior labels, or the known ones, train a linear classifier on the texts' words, which also finds words that no list has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import word_windows as ww
from pitwall.llm.samples import drawn, in_fold, one_batch
from pitwall.session import checkpoint_dir

#: Insults and abuse, by voter. No word may be an ordinary one in another of the languages.
LEXICONS = {
    "fools": "idiot idiots moron morons fool fools imbecile imbeciles dumbass dimwit halfwit simpleton clown clowns",
    "dullness": "stupid dumb brainless clueless retarded braindead ignorant",
    "failures": "loser losers failure coward cowards weakling",
    "filth": "scum trash garbage filth vermin parasite parasites pigs",
    "contempt": "pathetic worthless disgusting useless repulsive revolting despicable hateful",
    "swearing": "fuck fucking fucked shit shitty bitch bitches bastard bastards asshole assholes damn crap",
    "threats": "kill murder strangle rape",
    "german": "idioten trottel dummkopf arschloch scheiße verlierer abschaum widerlich erbärmlich wertlos hurensohn drecksau",
    "french": "imbécile crétin connard connasse salaud merde ordure minable dégoûtant abruti débile putain",
    "spanish": "idiota imbécil estúpido estúpida basura asqueroso patético inútil gilipollas cabrón mierda escoria",
}
#: Words that speak to the reader.
ADDRESS = "you your yours yourself u ur du dich dir dein deine tu te toi ton ta vous votre tú ti tus usted"
#: Votes of a text: each lexicon, then several lexicons at once, several hits, a text that keeps addressing its reader,
#: words in capitals, repeated exclamation marks, and no hit at all.
VOTERS = (*LEXICONS, "several_lists", "repeated_hits", "address", "capitals", "exclamations", "no_hit")
#: Shares of all words from which a text counts as addressing its reader, or as written in capitals.
MIN_ADDRESS = 0.05
MIN_CAPITALS = 0.3
#: A vote against toxicity needs this many words to rest on.
MIN_CLEAN_WORDS = 10
FIT_DOCS = 8_000
VOCABULARY = 500
MIN_SCORE = 0.7


def _letter_hashes(words: list[str]) -> np.ndarray:
    return next(ww.words_of(pa.array([" ".join(words)]), ww.LETTERS)).hashes


@cache
def _lexicon_table() -> tuple[np.ndarray, np.ndarray]:
    """Sorted word hashes and, for each, the lexicons that have the word, as bits."""
    bits: dict[int, int] = {}
    for place, words in enumerate(LEXICONS.values()):
        for value in _letter_hashes(words.split()).tolist():
            bits[value] = bits.get(value, 0) | 1 << place
    hashes = np.array(sorted(bits), np.uint64)
    return hashes, np.array([bits[h] for h in hashes.tolist()], np.int64)


def _looked_up(words: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are in a sorted table, and where in it."""
    maybe = np.zeros(1 << 16, bool)
    maybe[table >> np.uint64(48)] = True
    at = np.flatnonzero(maybe[words >> np.uint64(48)])
    place = np.searchsorted(table, words[at])
    found = table[np.minimum(place, len(table) - 1)] == words[at]
    return at[found], place[found]


def _per_text(words: ww.Words, marked: np.ndarray) -> np.ndarray:
    """How many of the marked words each text has."""
    sums = np.concatenate(([0], np.cumsum(marked)))
    return sums[words.bounds[1:]] - sums[words.bounds[:-1]]


def _manners(words: ww.Words) -> list[np.ndarray]:
    """Which texts address their reader, are written in capitals, or exclaim, whatever words they use."""
    sizes = np.maximum(words.counts, MIN_CLEAN_WORDS)
    spoken = np.isin(words.hashes, _address_hashes())
    capital = np.concatenate(([0], np.cumsum((words.data >= 65) & (words.data <= 90))))
    lengths = words.ends - words.starts
    shouted = (lengths >= 3) & (capital[words.ends] - capital[words.starts] == lengths)
    marks = words.data == ord("!")
    marks = np.concatenate(([0], np.cumsum(marks & np.append(False, marks[:-1]))))
    exclaimed = marks[words.offsets[1:]] - marks[words.offsets[:-1]]
    return [_per_text(words, spoken) >= MIN_ADDRESS * sizes, _per_text(words, shouted) >= MIN_CAPITALS * sizes, exclaimed >= 2]


@cache
def _address_hashes() -> np.ndarray:
    return _letter_hashes(ADDRESS.split())


def votes(texts: pa.Array) -> np.ndarray:
    """For each text, the voters that vote, as bits in the order of ``VOTERS``. All but the last vote "toxic"."""
    table, bits = _lexicon_table()
    result = np.zeros(len(texts), np.int64)
    for words in ww.words_of(texts, ww.LETTERS):
        at, place = _looked_up(words.hashes, table)
        owners = np.searchsorted(words.bounds, at, side="right") - 1
        own = np.zeros(len(words.counts), np.int64)
        np.bitwise_or.at(own, owners, bits[place])
        hits = np.bincount(owners, minlength=len(own))
        lists = sum((own >> i) & 1 for i in range(len(LEXICONS)))
        signs = [lists >= 2, hits >= 3, *_manners(words), (hits == 0) & (words.counts >= MIN_CLEAN_WORDS)]
        for place, sign in enumerate(signs, len(LEXICONS)):
            own |= sign.astype(np.int64) << place
        result[words.first:words.first + len(own)] = own
    return result


def label_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """P(toxic) for each vote pattern, by expectation maximisation over the counts of all patterns.

    Voters that agree beyond what the classes explain repeat each other: each voter's evidence is divided
    by one plus its remaining correlations with the others, and the model is estimated again.
    """
    if not len(patterns):
        return np.zeros(0)
    fired = (patterns[:, None] >> np.arange(len(VOTERS)) & 1).astype(float)
    toxic_votes, clean_votes = fired[:, :-1].sum(axis=1), fired[:, -1]
    posterior = np.where(toxic_votes > 0, np.minimum(0.5 + 0.2 * toxic_votes, 0.95), np.where(clean_votes > 0, 0.02, 0.1))
    weights, share = np.ones(len(VOTERS)), counts / counts.sum()
    for _ in range(2):
        for _ in range(rounds):
            rates = []
            for belief in (posterior, 1 - posterior):
                mass = belief * counts
                rates.append(((mass @ fired) + 0.5) / (mass.sum() + 1))
            prior = np.clip(posterior @ share, 1e-4, 0.5)
            # A voter never counts against its own side.
            rates[0][:-1], rates[0][-1] = np.maximum(rates[0][:-1], rates[1][:-1]), min(rates[0][-1], rates[1][-1])
            evidence = fired * np.log(rates[0] / rates[1]) + (1 - fired) * np.log((1 - rates[0]) / (1 - rates[1]))
            posterior = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + evidence @ weights, -30, 30)))
        rest = fired - posterior[:, None] * rates[0] - (1 - posterior[:, None]) * rates[1]
        cover = (rest * share[:, None]).T @ rest
        scale = np.sqrt(np.maximum(np.diag(cover), 1e-12))
        ties = np.maximum(cover / scale[:, None] / scale, 0) * (scale[:, None] > 1e-5) * (scale > 1e-5)
        weights = 1 / (1 + (ties - np.diag(np.diag(ties))).sum(axis=1))
    return posterior


@dataclass
class Model:
    words: np.ndarray
    weights: np.ndarray
    bias: float


def telling_words(described: DataFrame, vocabulary: int = VOCABULARY) -> list[int]:
    """Hashes of the words whose presence speaks best for a toxic text, at most ``vocabulary``.

    Takes ``posterior, words``: how likely each text is toxic, and its distinct words.
    """
    toxic, texts = described.agg(F.coalesce(F.sum("posterior"), F.lit(0.0)), F.count("*")).first()
    found = (described.select("posterior", F.explode("words").alias("word")).groupBy("word")
             .agg(F.sum("posterior").alias("toxic"), F.count("*").alias("texts")).where("texts >= 5"))
    rate, other = (F.col("toxic") + 0.5) / (toxic + 1), (F.col("texts") - F.col("toxic") + 0.5) / (texts - toxic + 1)
    gain = (rate - other) * F.log(rate / other)
    return sorted(r.word for r in found.where(rate > other).orderBy(gain.desc(), "word").limit(vocabulary).collect())


def fit(posterior: np.ndarray, present: np.ndarray, words: np.ndarray, steps: int = 400) -> Model:
    """A logistic model of the posterior labels on which of the words a text has (a row of ``present`` each).

    All other words have no weight, so that long texts do not add up noise or hide a few insults.
    """
    present = np.column_stack((present, np.ones(len(present)))).astype(np.float32)
    posterior = posterior.astype(np.float32)
    theta = np.zeros(present.shape[1], np.float32)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        slope = present.T @ (1 / (1 + np.exp(-(present @ theta))) - posterior) / len(present)
        slope[:-1] += 5e-5 * np.sign(theta[:-1])
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Model(words, np.where(np.abs(theta[:-1]) < 0.1, 0, theta[:-1]), float(theta[-1]))


def learn(docs: DataFrame, fit_docs: int = FIT_DOCS, labels: DataFrame | None = None) -> Model:
    """Estimates the label model on the votes of all documents, and fits the classifier on about ``fit_docs``
    texts with toxic votes and as many without. Of each of these, the driver sees only which telling words it has.

    ``labels`` (``doc_id, toxic``) may say of some documents what they are; about twice ``fit_docs`` of them take part,
    with that label. Other texts without toxic votes are then left out: they can hold insults that no voter knows.

    Null and empty texts get no votes. Rows that share a ``doc_id`` all vote, and may all be drawn.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(votes(batch.column("text")))], names=["doc_id", "votes"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in ww.words_of(batch.column("text"), ww.LETTERS):
                rows = slice(words.first, words.first + len(words.counts))
                likely = posterior[np.searchsorted(patterns, batch.column("votes").to_numpy()[rows])]
                known = batch.column("toxic").to_numpy(zero_copy_only=False)[rows]
                likely = np.where(np.isnan(known), likely, known)
                own = [np.unique(words.hashes[a:b]).view(np.int64) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
                yield pa.record_batch([pa.array(likely), pa.array(own, pa.list_(pa.int64()))], names=["posterior", "words"])

    checkpoint_dir(docs.sparkSession)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    voted = docs.mapInArrow(vote, "doc_id long, votes long").checkpoint()
    rows = voted.groupBy("votes").count().orderBy("votes").collect()  # at most one row for each set of voters
    patterns, counts = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], float)
    posterior = label_posteriors(patterns, counts)
    against = 1 << len(VOTERS) - 1
    suspect = (patterns > 0) & (patterns != against)
    if labels is None:
        voted, known, clean = voted.withColumn("toxic", F.lit(None).cast("double")), 0, 0
    else:
        labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("toxic").cast("double")).alias("toxic"))
        voted = voted.join(labels, "doc_id", "left")
        known, clean = voted.agg(F.count("toxic"), F.count_if(F.col("toxic") == 0)).first()
    chosen = voted.where(
        F.when(F.col("toxic").isNotNull(), drawn("doc_id", known, 2 * fit_docs))
        .when(~F.col("votes").isin(0, against), drawn("doc_id", int(counts[suspect].sum()), fit_docs))
        .otherwise(F.lit(not clean) & drawn("doc_id", int(counts[~suspect].sum()), fit_docs))).dropDuplicates(["doc_id"])
    described = docs.join(F.broadcast(chosen), "doc_id").select("votes", "toxic", "text").mapInArrow(describe, "posterior double, words array<long>").checkpoint()
    words = telling_words(described)
    if not words:
        return Model(np.zeros(1, np.uint64), np.zeros(1), -5.0)
    table = described.select("posterior", F.array_intersect("words", F.array(*map(F.lit, words))).alias("own")).toArrow()
    own = one_batch(table, "own")
    present = np.zeros((len(own), len(words)), np.float32)
    present[np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy())), np.searchsorted(words, own.flatten().to_numpy())] = 1
    hashes = np.array(words, np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return fit(table.column("posterior").to_numpy(), present[:, order], hashes[order])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row: how likely the text is toxic. Null texts score as empty ones."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.full(batch.num_rows, model.bias)
            for words in ww.words_of(batch.column("text"), ww.LETTERS):
                at, place = _looked_up(words.hashes, model.words)
                owners = np.searchsorted(words.bounds, at, side="right") - 1
                cells = np.unique(owners * len(model.words) + place)
                margins[words.first:words.first + len(words.counts)] += np.bincount(
                    cells // len(model.words), model.weights[cells % len(model.words)], len(words.counts))
            yield pa.record_batch([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))],
                                  names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document; one of three folds takes no part in the learning."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = in_fold("doc_id", 3, 1)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic")
    return score_toxicity(docs, learn(docs.where(~held_out), labels=labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))
