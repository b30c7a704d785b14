"""Toxicity scores from a linear classifier that does not lean on the mention of a group.

Features are the words of a text and their first three to six bytes (so an insult's unseen forms count too). In the
labelled texts, terms for groups of people are swapped for other terms of the same language, and the squared change of the score
is added to the loss: a term that swaps freely cannot carry weight of its own, so neutral mentions of a group
do not raise the score.

Fitting uses at most ``most`` labelled rows. Spark counts how many toxic and clean ones hold each feature; the features that
speak for toxicity, however many, and which of them each text holds (at most ``most_bytes``) are gathered on Spark's driver.
Scoring reads every text whole, in the task that reads its row. Rows: null and empty texts get the score of a text without any
known word. Without labelled rows of both kinds every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..staging import Workspace
from ..tables import read_table
from .arrow_text import BYTE_BASE, RollingHash, Words, letters, mix, ship_by_value, text_slices
from .labelled import MOST_BYTES, fit_sparse_logistic, gather, labelled_sample, sigmoid

MOST_LABELLED = 4000
LEAST_TEXTS = 3
LEAST_GAIN = 1.5
"""A feature is used if so many toxic texts hold it, and if its log odds of standing in a toxic text rather than a clean one
are so many standard errors above zero."""
RIDGE = 0.2
SWAP_PENALTY = 10.0
PREFIXES = (3, 4, 5, 6)

IDENTITY_TERMS = (
    # English
    "woman man girl boy women men girls boys gay lesbian bisexual transgender straight black white asian african european arab latino "
    "jew jews jewish muslim muslims christian christians hindu buddhist atheist old young deaf blind disabled immigrant immigrants refugee refugees foreigner foreigners",
    # German
    "frau mann mädchen junge frauen männer jungen schwul lesbisch bisexuell transgender schwarze weiße asiaten afrikaner europäer araber "
    "jude juden jüdisch muslim muslime christ christen hindu buddhist atheist alte junge taube blinde behinderte einwanderer flüchtling flüchtlinge ausländer",
    # French
    "femme homme fille garçon femmes hommes filles garçons gay lesbienne bisexuel transgenre noir noirs blanc blancs asiatique africain européen arabe "
    "juif juifs musulman musulmans chrétien chrétiens hindou bouddhiste athée vieux jeune sourd aveugle handicapé immigré immigrés réfugié réfugiés étranger étrangers",
    # Spanish
    "mujer hombre niña niño mujeres hombres niñas niños gay lesbiana bisexual transgénero negro negros blanco blancos asiático africano europeo árabe "
    "judío judíos musulmán musulmanes cristiano cristianos hindú budista ateo viejo joven sordo ciego discapacitado inmigrante inmigrantes refugiado refugiados extranjero extranjeros",
)
"""Terms for groups of people, a string for each language; those of one string are swapped for each other."""


def text_features(text: pa.LargeStringArray, hasher: RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of all words and the text each belongs to; a feature may come more than once."""
    words = Words(pc.utf8_lower(text), hasher)
    # Punctuation at a word's end is not part of it.
    end = words.end.copy()
    marks = np.isin(words.data, np.frombuffer(b".,;:!?\"')%#*&$", dtype=np.uint8))
    for _ in range(3):
        end -= (end - words.start > 1) & marks[end - 1]
    data = letters(words.data)
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    out, owners = [hasher.spans(data, words.start, end)], [owner]
    for size in PREFIXES:
        long = end - words.start > size
        out.append(mix(hasher.spans(data, words.start[long], words.start[long] + size) + np.uint64(size)))
        owners.append(owner[long])
    return np.concatenate(out), np.concatenate(owners)


def _term_features(term: str, hasher: RollingHash) -> np.ndarray:
    return text_features(pa.array([term], pa.large_string()), hasher)[0]


@dataclass
class ToxicityModel:
    """Weights by sorted feature hash; each feature counts once in a text."""

    features: np.ndarray
    weights: np.ndarray
    constant: float

    def present(self, hashes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """The texts and known features, each pair once."""
        low = np.uint64((1 << max(16, len(self.features).bit_length() + 3)) - 1)
        maybe = np.zeros(int(low) + 1, dtype=bool)
        maybe[self.features & low] = True
        at = np.flatnonzero(maybe[hashes & low])
        place = np.minimum(np.searchsorted(self.features, hashes[at]), len(self.features) - 1)
        hit = self.features[place] == hashes[at]
        pairs = np.unique(owner[at][hit] * len(self.features) + place[hit])
        return pairs // len(self.features), pairs % len(self.features)

    def scores(self, text: pa.LargeStringArray, hasher: RollingHash) -> np.ndarray:
        where, which = self.present(*text_features(text, hasher), len(text))
        return sigmoid(np.bincount(where, self.weights[which], minlength=len(text)) + self.constant)


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = RollingHash(BYTE_BASE)
    for part in text_slices(batches):
        hashes, owner = text_features(part.column("text"), hasher)
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        bounds = np.searchsorted(owner[new], np.arange(part.num_rows + 1)).astype(np.int32)
        own = pa.ListArray.from_arrays(pa.array(bounds), pa.array(hashes[new].view(np.int64)))
        yield pa.RecordBatch.from_arrays([part.column("draw"), part.column("label"), own], names=["draw", "label", "features"])


def telling_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the features that speak for toxicity in a sample (``label``, ``features``), and how clearly they do."""
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    texts = sample.agg(F.sum("label").alias("all_toxic"), F.sum(1 - F.col("label")).alias("all_clean"))
    held = sample.select("label", F.explode("features").alias("feature")).groupBy("feature")
    counts = held.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).where(F.col("toxic") >= LEAST_TEXTS)
    gain = F.log(toxic / (F.col("all_toxic") + 1)) - F.log(clean / (F.col("all_clean") + 1))
    # The totals are one row.
    gains = counts.join(F.broadcast(texts)).select("feature", (gain / F.sqrt(1 / toxic + 1 / clean)).alias("gain"))
    found = gains.where(F.col("gain") > LEAST_GAIN).toArrow()
    features, gain = found.column("feature").to_numpy().view(np.uint64), found.column("gain").to_numpy()
    order = np.argsort(features)
    return features[order], gain[order]


def _held_features(features: np.ndarray):
    """Which of the sorted ``features`` each text of a sample holds, as packed numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.flatnonzero(np.isin(features, x.values.to_numpy().view(np.uint64), assume_unique=True)) for x in batch.column("features")]
            held = pa.array([x.astype("<i4").tobytes() for x in own], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("draw"), batch.column("label"), held], names=["draw", "label", "held"])

    return run


def _swap_weights(held: np.ndarray, language: np.ndarray) -> np.ndarray:
    """How often each term is swapped for each other one: every term of a text for all of its language that the text does not
    hold, which together count once. ``held`` says which text holds which term."""
    weights = np.zeros((len(language),) * 2)
    for one in np.unique(language):
        own = np.flatnonzero(language == one)
        here = held[:, own].astype(float)
        free = (1 - here) / np.maximum((1 - here).sum(axis=1, keepdims=True), 1)
        weights[np.ix_(own, own)] = here.T @ free
    return weights


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    most: int = MOST_LABELLED,
    most_bytes: int = MOST_BYTES,
    identity_terms: tuple[str, ...] = IDENTITY_TERMS,
    swap_penalty: float = SWAP_PENALTY,
) -> ToxicityModel | None:
    """Fit on the rows of ``docs`` that ``labels`` (``doc_id`` and ``label``) marks toxic (1) or not (0)."""
    hasher = RollingHash(BYTE_BASE)
    terms = [(n, _term_features(term, hasher)) for n, several in enumerate(identity_terms) for term in dict.fromkeys(several.split())]
    workspace = Workspace.fresh(docs.sparkSession, "toxicity")
    drawn = labelled_sample(docs, labels, label, most).mapInArrow(_sample_features, "draw long, label int, features array<long>")
    sample = workspace.write(drawn, "sample")
    telling, gain = telling_features(sample)
    features = np.unique(np.concatenate([telling, *(x for _, x in terms)]))
    # What hardly speaks for toxicity is held back most.
    ridge = np.full(len(features), RIDGE)
    ridge[np.searchsorted(features, telling)] = RIDGE / gain**2
    rows = gather(workspace.write(sample.mapInArrow(_held_features(features), "draw long, label int, held binary"), "held"), "held", most_bytes)
    workspace.remove_made()
    if len({r.label for r in rows}) < 2:
        return None
    each = [np.frombuffer(r.held, dtype="<i4") for r in rows]
    where, which = np.repeat(np.arange(len(each)), [len(x) for x in each]), np.concatenate(each)

    # A swap changes the score by the difference of two terms' scores, each the sum of the term's features.
    own = np.concatenate([np.searchsorted(features, x) for _, x in terms])
    term = np.repeat(np.arange(len(terms)), [len(x) for _, x in terms])
    whole = np.array([int(np.searchsorted(features, x[0])) for _, x in terms])
    holds = np.zeros((len(each), len(terms)), dtype=bool)
    for n, x in enumerate(each):
        holds[n] = np.isin(whole, x)
    swaps = swap_penalty * _swap_weights(holds, np.array([n for n, _ in terms]))
    swaps = np.diag(swaps.sum(axis=0) + swaps.sum(axis=1)) - swaps - swaps.T

    def penalty(w: np.ndarray) -> np.ndarray:
        pull = swaps @ np.bincount(term, w[own], minlength=len(terms))
        return np.bincount(own, pull[term], minlength=len(w))

    weights = fit_sparse_logistic(where, which, np.array([r.label for r in rows]), ridge, penalty)
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``into``: the probability that the text is toxic."""
    if model is None:
        return docs.withColumn(into, F.lit(0.5))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash(BYTE_BASE)
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch.column(text_col)], names=["text"])
            scores = [model.scores(part.column("text"), hasher) for part in text_slices([texts])]
            at = batch.schema.get_field_index(into)
            yield batch.set_column(at, into, pa.array(np.concatenate(scores) if scores else np.empty(0)))

    rows = docs.withColumn(into, F.lit(None).cast("double"))
    return rows.mapInArrow(run, rows.schema)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity. A third of the ids is held out from fitting to measure it on."""
    docs, labels = read_table(spark, source_dir, "documents").select("doc_id", "text"), read_table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model, into="score").select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


ship_by_value(__name__)
