"""Scan text for credentials, using a random forest to filter out false positives.

A high-recall regex finds candidates: long tokens, values assigned to credential-like names, and passwords in URLs. A
forest trained on labelled findings classifies each by its length, character transitions, dictionary coverage, path and
neighbouring words. Everything is a DataFrame expression or an MLlib stage, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    substring_index,
    transform,
    xxhash64,
)

from skyledger.llm.frames import bounded_sample, sanitise_text, settle, select_texts
from skyledger.session import new_scratch_folder

CONTEXT_CHARACTERS = 40
NEIGHBOUR_WORDS = 3

# Suffixes of identifiers that typically hold credentials.
SECRET_NAMES = (
    "auth",
    "credential",
    "key",
    "pass",
    "passphrase",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)

# Words commonly found in identifiers and placeholders.
COMMON_WORDS = tuple(
    "abstract access account admin api application array buffer cache change check class client code config "
    "connection content context controller create data default delete demo document dummy element enter environment "
    "error event example factory fake field file format function get handler here hidden index input insert item key "
    "list load local manager message method model name none null number object option output password path "
    "placeholder private process property public read redacted replace request required response result sample secret "
    "server service session set string system table test text todo token type update user value view write your".split()
)

_TOKEN_CHARACTER = r"[\w+/-]"
_ASSIGNMENT_PATTERN = r"""[=:][ \t]{0,3}["']?"""
_CANDIDATE_SUBPATTERNS = (
    rf"""(?<={_ASSIGNMENT_PATTERN})(?<=(?i:{"|".join(SECRET_NAMES)})["']?[ \t]{{0,3}}{_ASSIGNMENT_PATTERN})[^\s"'`,;]{{5,}}[^\s"'`,;.]""",
    r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s:/@]{4,128}+(?=@)",
    rf"{_TOKEN_CHARACTER}{{20,}}+(?:\.{_TOKEN_CHARACTER}{{20,}}+){{0,2}}(?:={{1,2}}(?!\w))?",
)
# Cheap lookarounds come first, so the subpatterns are only tried at the start of a sufficiently long word.
CANDIDATE_PATTERN = (
    rf"(?<!{_TOKEN_CHARACTER})(?=\S{{6}})(?:{'|'.join(_CANDIDATE_SUBPATTERNS)})"
)
# Every match is at least four characters long, so this many candidates fill the context window.
_CONTEXT_CANDIDATES = -(-CONTEXT_CHARACTERS // 4)

# Each pattern's match count per character is a feature: character classes first, then character transitions.
_CHARACTER_CLASS_PATTERNS = (
    "[a-z]",
    "[A-Z]",
    "[0-9]",
    "[0-9a-fA-F]",
    "[aeiouAEIOU]",
    "[_/.-]",
    "[^A-Za-z0-9_/.-]",
    "[a-z](?=[A-Z])",
    "[A-Z](?=[a-z])",
    "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
    "(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])",
    "(?i)[b-df-hj-np-tv-z](?=[aeiou])",
    r"(.)(?=\1)",
)
_FINDINGS_PER_PARTITION = 10_000


@dataclass(frozen=True)
class ForestTrainingSettings:
    """Settings for fitting the forest on a reproducible sample of at most ``max_findings`` distinct labelled findings.

    The ``clue_count`` most frequent context tokens (before, after and in the path) become features. The
    ``dictionary_size`` most frequent surrounding words extend the dictionary, adapting it to the corpus languages.
    """

    trees: int = 40
    max_depth: int = 10
    max_findings: int = 20_000
    clue_count: int = 100
    dictionary_size: int = 300
    seed: int = 0


def find_candidates(docs: DataFrame) -> DataFrame:
    """Find candidates in ``docs`` (``doc_id``, ``text``, ``path``), with same-line ``before`` and ``after`` context.

    ``start`` and the exclusive ``end`` are code point offsets. A null ``text`` or ``path`` is treated as empty, ids
    are passed through, and candidates from duplicate rows are deduplicated.
    """
    matched_docs = (
        select_texts(docs, sanitise_text("path"))
        .withColumn(
            "values",
            _evaluate_once(regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)),
        )
        .filter("size(values) > 0")
        .withColumns(
            {"variant": xxhash64("text"), "gaps": split("text", CANDIDATE_PATTERN)}
        )
    )
    # Keep only the ends of each gap between candidates; offsets come from a running sum of gap and value lengths.
    explode_expr = f"""posexplode(transform(values, (value, place) -> struct(
        value,
        length(gaps[place]) + length(value) AS advance,
        right(gaps[place], {CONTEXT_CHARACTERS}) AS gap_before,
        left(gaps[place + 1], {CONTEXT_CHARACTERS}) AS gap_after
    ))) AS (place, piece)"""
    candidates = (
        matched_docs.selectExpr("doc_id", "path", "variant", explode_expr)
        .select("*", "piece.*")
        .drop("piece")
        .distinct()
    )
    doc_window = Window.partitionBy("doc_id", "path", "variant").orderBy("place")
    end = F.sum("advance").over(doc_window)
    return candidates.select(
        "doc_id",
        "path",
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        "value",
        *_extract_context(doc_window),
    )


def _extract_context(doc_window: WindowSpec) -> tuple[Column, Column]:
    """Build the ``before`` and ``after`` context columns.

    Context includes neighbouring candidates, because a long credential-like name is itself matched as a candidate.
    """
    width = lit(CONTEXT_CHARACTERS)
    tail = right(concat("gap_before", "value"), width)
    head = left(concat("value", "gap_after"), width)
    preceding = collect_list(tail).over(
        doc_window.rowsBetween(-_CONTEXT_CANDIDATES, -1)
    )
    following = collect_list(head).over(doc_window.rowsBetween(1, _CONTEXT_CANDIDATES))
    return (
        substring_index(
            right(concat_ws("", preceding, "gap_before"), width), "\n", -1
        ).alias("before"),
        substring_index(
            left(concat_ws("", "gap_after", following), width), "\n", 1
        ).alias("after"),
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimiser cannot inline it into filters and lambdas."""
    return explode(array(expr))


def _extract_words(column: Column | str) -> Column:
    return regexp_extract_all(lower(column), lit("[a-z]{2,24}"), 0)


def _extract_context_tokens() -> Column:
    """Return the nearest words on either side and the words in the path, each prefixed with its source."""

    def add_prefix(prefix: str, words: Column) -> Column:
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    words_before = reverse(_extract_words("before"))
    words_after = _extract_words("after")
    return concat(
        add_prefix("before", F.slice(words_before, 1, NEIGHBOUR_WORDS)),
        add_prefix("after", F.slice(words_after, 1, NEIGHBOUR_WORDS)),
        add_prefix("path", _extract_words("path")),
    )


@dataclass(frozen=True)
class _FeatureExtractor:
    clues: Sequence[str]
    dictionary: Sequence[str]

    def add(self, findings: DataFrame) -> DataFrame:
        value = col("value")
        length = greatest(F.length("value"), lit(1))
        dictionary_pattern = "|".join(
            sorted(self.dictionary, key=lambda word: (-len(word), word))
        )
        base_features = array(
            length,
            size(array_distinct(split(value, ""))) / length,
            *(
                regexp_count(value, lit(pattern)) / length
                for pattern in _CHARACTER_CLASS_PATTERNS
            ),
            1 - F.length(regexp_replace(lower(value), dictionary_pattern, "")) / length,
            col("before")
            .rlike(rf"(?i)(?:{'|'.join(SECRET_NAMES)})\W{{1,8}}$")
            .cast("int"),
            col("before").rlike(rf"{_ASSIGNMENT_PATTERN}$").cast("int"),
        )
        vocabulary = split(lit(" ".join(self.clues)), " ")
        token_flags = transform(
            vocabulary, lambda token: array_contains("clues", token).cast("double")
        )
        vector = array_to_vector(concat(base_features, token_flags))
        return findings.withColumn(
            "clues", _evaluate_once(_extract_context_tokens())
        ).withColumn("features", vector)


@dataclass(frozen=True)
class SecretFilter:
    """A fitted random forest and its feature extractor. If ``forest`` is None, every candidate is kept with score 1."""

    features: _FeatureExtractor
    forest: RandomForestClassificationModel | None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``find_candidates`` with ``score``, the probability that each is a credential."""
        candidates = find_candidates(docs)
        if self.forest is None:
            return candidates.withColumn("score", lit(1.0))
        predictions = self.forest.transform(self.features.add(candidates))
        return predictions.select(
            *candidates.columns, vector_to_array("probability")[1].alias("score")
        )

    def scan(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the candidates that score at least ``threshold``."""
        return self.score(docs).filter(col("score") >= threshold)


def fit_secret_filter(
    findings: DataFrame, settings: ForestTrainingSettings = ForestTrainingSettings()
) -> SecretFilter:
    """Train a filter on rows of ``value``, ``before``, ``after``, ``path`` and the label ``is_secret``.

    Unlabelled rows are ignored and other nulls are treated as empty strings. Unless both classes are present, no model
    is trained and the filter keeps every candidate.
    """
    text_columns = [
        sanitise_text(name) for name in ("value", "before", "after", "path")
    ]
    label = col("is_secret").cast("boolean").cast("double")
    labelled = (
        findings.withColumn("label", _evaluate_once(label))
        .dropna(subset="label")
        .select(*text_columns, "label")
    )
    sample = settle(
        bounded_sample(labelled.distinct(), settings.max_findings, *labelled.columns)
    )
    num_rows, num_classes = sample.agg(count("*"), count_distinct("label")).first()
    if num_classes < 2:
        return SecretFilter(_FeatureExtractor((), COMMON_WORDS), None)

    # MLlib samples per partition, so make the partitioning depend only on the data and not on the cluster.
    sample = settle(
        sample.repartition(
            -(-num_rows // _FINDINGS_PER_PARTITION), "draw"
        ).sortWithinPartitions("draw")
    )
    context_words = F.filter(
        _extract_words(concat_ws(" ", "before", "after")),
        lambda word: F.length(word) > 2,
    )
    dictionary = {
        *COMMON_WORDS,
        *_get_most_frequent_words(sample, context_words, settings.dictionary_size),
    }
    extractor = _FeatureExtractor(
        _get_most_frequent_words(
            sample, _extract_context_tokens(), settings.clue_count
        ),
        sorted(dictionary),
    )
    classifier = RandomForestClassifier(
        numTrees=settings.trees, maxDepth=settings.max_depth, seed=settings.seed
    )
    # Save and reload the model to drop its training summary. The summary references the session, which cannot be
    # serialised for tasks once it has observed metrics.
    model_path = new_scratch_folder(findings.sparkSession, "forest")
    classifier.fit(settle(extractor.add(sample).select("features", "label"))).save(
        model_path
    )
    return SecretFilter(extractor, RandomForestClassificationModel.load(model_path))


def _get_most_frequent_words(sample: DataFrame, words: Column, limit: int) -> list[str]:
    word_counts = (
        sample.select(explode(array_distinct(words)).alias("word"))
        .groupBy("word")
        .count()
    )
    return [
        row.word
        for row in word_counts.orderBy(desc("count"), "word").limit(limit).collect()
    ]
