"""Toxicity scores from a weighted lexicon, which labelled documents extend and calibrate."""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    left,
    length,
    lit,
    log,
    log2,
    rtrim,
    when,
    xxhash64,
)

from claimsieve.llm.corpus import (
    project,
    restore_columns,
    with_temp_columns,
    valid_utf8_text,
)
from claimsieve.llm.lexicon import STEM_WILDCARD, LexiconMatcher, normalize_words
from claimsieve.operators.lookup import matching
from claimsieve.operators.numbering import top_k_per_group
from claimsieve.sources.workspace import materialize, scratch_scope

# The score from which a text is predicted to be toxic.
THRESHOLD = 0.7

# Common English insults to start from, by weight: plain ones, and those with innocent senses too.
_INSULTS = {
    10.0: "asshole*, bastard*, bitch*, cretin*, dumbass*, fuck*, idiot*, imbecile*, kill yourself, "
    "moron*, piece of shit, scumbag*",
    5.0: "dumb, hate you, jerk, loser, losers, scum, shut up, stupid",
}

# Phrases in which one of those is no insult.
_ALLOWED_PHRASES = (
    "bastard sword, dumb luck, dumb terminal, idiot proof, jerk chicken, knee jerk, pond scum, "
    "soap scum, winners and losers"
)

_STEM_LENGTHS = range(4, 11)
_TERMS_PER_BATCH = 500_000

# A learned entry must be this sure a sign, and this many times too good to be one by chance.
_MIN_PRECISION = 0.7
_SIGNIFICANCE_MARGIN = 20

# It must also be among the few best signs of some toxic examples.
_TOP_TERMS_PER_EXAMPLE = 5
_MIN_EXAMPLES = 2

# Densities are calibrated in steps of which this many make a doubling.
_STEPS_PER_DOUBLING = 8


def _seed_lexicon_weights() -> dict[str, float]:
    return {
        entry: weight
        for weight, entries in _INSULTS.items()
        for entry in entries.split(", ")
    }


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon's `weights` and `exceptions`, and the `density` at which a text counts as toxic.

    An entry is a word or phrase; with a closing `*` it is a stem. Its weight is the odds that a hit
    lies in a toxic text. As it comes, the model knows a few English insults, and finds one plain
    insult in 400 words toxic.
    """

    weights: Mapping[str, float] = field(default_factory=_seed_lexicon_weights)
    exceptions: tuple[str, ...] = tuple(_ALLOWED_PHRASES.split(", "))
    density: float = 0.5

    def score(self, docs: DataFrame) -> DataFrame:
        """Append `score`, from 0 to 1, and `predicted`: 1 from a score of 0.7 on, and else 0.

        Only `text` is read, and all of it, so repeated texts score alike. The score rises with the
        density of hits. It is 0 without any, and so for null and empty texts. All columns are
        kept, but the two results replace any of their names. An empty table gives no rows.
        """
        rows = with_temp_columns(docs, density=self._density(docs, valid_utf8_text()))
        odds = col("density") / self.density * THRESHOLD
        score = odds / (odds + (1 - THRESHOLD))
        return restore_columns(
            rows, docs, score=score, predicted=(score >= THRESHOLD).cast("int")
        )

    def fit(
        self, docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
    ) -> "ToxicityModel":
        """This model with the entries, exceptions and density that `labels.toxic` teaches.

        It learns from a sample of at most `max_examples` labelled documents, chosen by a hash of
        `doc_id`, and adds every entry and exception that those support. Null labels and ids are
        ignored, and so are other columns. A document with several labels takes the highest, and
        copies of a text count once. Without both toxic and clean examples, as in an empty table,
        there is nothing to learn.
        """
        with scratch_scope(docs.sparkSession):
            examples = materialize(
                _select_training_examples(docs, labels, max_examples)
            )
            toxic, total = examples.agg(count_if("is_toxic"), F.count("*")).first()
            if not 0 < toxic < total:
                return self
            terms = materialize(
                examples.mapInArrow(_count_terms, "term string, toxic long, clean long")
                .groupBy("term")
                .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            )
            learned = _select_top_terms(examples, _rank_candidate_terms(terms))
            extended = ToxicityModel(
                {**self.weights, **learned},
                (*self.exceptions, *_false_positive_words(terms, learned)),
                self.density,
            )
            return extended._calibrated(examples)

    def _density(self, rows: DataFrame, text: Column) -> Column:
        lexicon = rows.sparkSession.sparkContext.broadcast(
            (dict(self.weights), self.exceptions)
        )

        @arrow_udf("double")
        def densities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = LexiconMatcher(*lexicon.value)
            for texts in batches:
                found = [matcher.density(normalize_words(one.as_py())) for one in texts]
                yield pa.array(found, pa.float64())

        # Marked so, the function is not run a second time for a filter on its result.
        return densities.asNondeterministic()(text)

    def _calibrated(self, examples: DataFrame) -> "ToxicityModel":
        """The model with the density that misjudges the fewest examples, midway in its gap."""
        step = floor(log2("density") * _STEPS_PER_DOUBLING).alias("step")
        steps = sorted(
            examples.withColumn("density", self._density(examples, col("text")))
            .filter(col("density") > 0)
            .groupBy(step)
            .agg(F.sum(when(col("is_toxic"), 1).otherwise(-1)).alias("gain"))
            .collect()
        )
        if not steps:
            return self
        gains = [
            sum(row.gain for row in steps[first:]) for first in range(len(steps) + 1)
        ]
        margin = 4 * _STEPS_PER_DOUBLING
        edges = [
            steps[0].step - margin,
            *[row.step for row in steps],
            steps[-1].step + margin,
        ]
        below, above = edges[gains.index(max(gains)) :][:2]
        return replace(
            self, density=2 ** ((below + 1 + above) / 2 / _STEPS_PER_DOUBLING)
        )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, most: int
) -> DataFrame:
    known = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    known = known.agg((F.max(col("toxic").cast("int")) > 0).alias("is_toxic"))
    # An id and a flag for each of a bounded number of examples, so the corpus is not shuffled.
    chosen = broadcast(known.orderBy(xxhash64("doc_id")).limit(most))
    texts = project(docs, doc_id=col("doc_id"), text=valid_utf8_text()).join(
        chosen, "doc_id"
    )
    return (
        top_k_per_group(texts, 1, "doc_id", "text")
        .select("text", "is_toxic")
        .distinct()
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's and stem's hits in toxic and in clean examples. A word counts once in each."""
    anywhere, in_toxic = Counter(), Counter()

    def drained() -> pa.RecordBatch:
        toxic = [in_toxic.pop(term, 0) for term in anywhere]
        clean = [count - own for count, own in zip(anywhere.values(), toxic)]
        counted = pa.record_batch(
            {"term": list(anywhere), "toxic": toxic, "clean": clean}
        )
        anywhere.clear()
        return counted

    for batch in batches:
        for text, is_toxic in zip(batch["text"], batch["is_toxic"].to_pylist()):
            words = set(normalize_words(text.as_py()))
            stems = [
                word[:n] + STEM_WILDCARD
                for n in _STEM_LENGTHS
                for word in words
                if len(word) >= n
            ]
            terms = [*words, *stems]
            anywhere.update(terms)
            in_toxic.update(terms if is_toxic else ())
            if len(anywhere) >= _TERMS_PER_BATCH:
                yield drained()
    if anywhere:
        yield drained()


def _rank_candidate_terms(terms: DataFrame) -> list[tuple[str, float]]:
    """The terms that mark toxic examples beyond chance, with their weights, the strongest first.

    The evidence is a log likelihood ratio. Among `n` equally frequent terms, chance alone gives
    one about `log(n)` of it. Of terms with equal evidence, the most specific comes first.
    """
    toxic, clean = col("toxic"), col("clean")
    terms = terms.withColumn("hits", toxic + clean)
    toxic_share = terms.agg(F.sum(toxic) / F.sum("hits")).first()[0]
    if toxic_share in (None, 0, 1):
        return []
    precision = toxic / col("hits")
    evidence = toxic * log(precision / toxic_share) + coalesce(
        clean * log((1 - precision) / (1 - toxic_share)), lit(0.0)
    )
    rivals = materialize(terms.groupBy("hits").agg(F.count("*").alias("rivals")))
    is_sure = (toxic >= _MIN_EXAMPLES) & (precision >= max(_MIN_PRECISION, toxic_share))
    letters = length(rtrim("term", lit(STEM_WILDCARD)))
    return (
        matching(terms.filter(is_sure), rivals, "hits")
        .filter(evidence > log(col("rivals") * _SIGNIFICANCE_MARGIN))
        .orderBy(evidence.desc(), letters.desc(), "term")
        .select("term", toxic / (clean + 1))
        .collect()
    )


def _select_top_terms(
    examples: DataFrame, candidates: list[tuple[str, float]]
) -> dict[str, float]:
    """The candidates that are among the strongest in enough toxic examples.

    This leaves out harmless words that merely keep company with insults, as in near copies.
    """
    strengths = {term: -place for place, (term, _) in enumerate(candidates)}
    shared = examples.sparkSession.sparkContext.broadcast(strengths)

    @arrow_udf("array<string>")
    def strongest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(shared.value)
        for texts in batches:
            hits = [
                sorted(set(matcher.hits(normalize_words(text.as_py()))))
                for text in texts
            ]
            best = [[term for _, term in own[-_TOP_TERMS_PER_EXAMPLE:]] for own in hits]
            yield pa.array(best, pa.list_(pa.string()))

    ballots = examples.filter("is_toxic").select(strongest("text").alias("terms"))
    votes = dict(
        ballots.select(explode("terms").alias("term")).groupBy("term").count().collect()
    )
    return {
        term: weight
        for term, weight in candidates
        if votes.get(term, 0) >= _MIN_EXAMPLES
    }


def _false_positive_words(terms: DataFrame, entries: Mapping[str, float]) -> list[str]:
    """The words that start with a learned stem, yet recur in clean examples only."""
    stems = [
        entry.removesuffix(STEM_WILDCARD)
        for entry in entries
        if entry.endswith(STEM_WILDCARD)
    ]
    has_stem = array_max(
        array(*[left("term", lit(n)).isin(stems) for n in _STEM_LENGTHS])
    )
    is_clean = (col("toxic") == 0) & (col("clean") >= _MIN_EXAMPLES)
    innocent = terms.filter(is_clean & ~col("term").endswith(STEM_WILDCARD) & has_stem)
    return [row.term for row in innocent.orderBy(desc("clean"), "term").collect()]
