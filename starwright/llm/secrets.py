"""Detect credentials in text using only built-in Spark functions.

Regex rules match well-known formats. Other long tokens are scored by two character-level Markov chains, one trained
on random strings and one on ordinary identifiers, and are flagged if they are much more likely under the first.
"""

from __future__ import annotations

import codecs
import json
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.frames import let, with_fields
from starwright.operators.reshape import project, filter_not_null


@dataclass(frozen=True)
class Rule:
    """A rule for leftmost non-overlapping matches of ``pattern``. The secret is ``group``, which must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
RANDOM = "random"
REDACTED = "[SECRET]"

# Characters allowed in a token, grouped by class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# Interpolation weight of the class-level transition probability, so that no transition has zero probability.
_CLASS_SMOOTHING = 0.1
_MIN_CODE_PHRASES = 5000
_RUNNING_TOTAL_CHUNK_SIZE = 256
# Decoding strips one leading BOM, so one is prepended to each segment to preserve any BOM in the text itself.
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE

# Common source code words, so the model learns what identifiers look like even from a prose-only corpus.
CODE_WORDS = """
    abstract access account adapter add address application array async background buffer build button cache callback
    change check class client column command component config connection container content context controller convert
    copy count create current data database default delete dialog directory document download element enabled error
    event exception execute export factory field file filter find format function get global group handler header
    helper image import index input instance interface item job json key layout length library list listener load local
    lock log manager map max message method model module name network next node number object option output package
    page parse path policy process project property provider proxy public query queue read register remove request
    resource response result role schema server service session set settings size source start state stream string
    support system table task test text thread time type update url user util value version view window work write zone
""".split()


@dataclass(frozen=True, eq=False)
class MarkovModel:
    """The log-likelihood ratio of each character transition in random strings versus identifiers."""

    log_ratios: np.ndarray

    def log_ratio(self, token: Column) -> Column:
        """Sum a token's transition log ratios, in nats. It must have at least two characters, all in the alphabet."""
        lookup = F.from_json(
            F.lit(json.dumps(self.log_ratios.round(2).ravel().tolist())),
            "array<double>",
        )
        return F.aggregate(
            _transition_ids(token),
            F.lit(0.0),
            lambda acc, transition_id: acc + lookup[transition_id],
        )


def train_markov(samples: DataFrame) -> MarkovModel:
    """Train both chains on ``samples (text, is_secret)``. Rows with nulls are ignored, and duplicates are counted.

    Transitions are counted in Spark, so the driver collects at most one row per label and bigram. A label with no
    samples gets a uniform distribution over characters.
    """
    bigram = F.explode(
        F.regexp_extract_all("text", F.lit(f"(?=({_TOKEN_CHARACTER}{{2}}))"), 1)
    )
    transitions = project(
        filter_not_null(samples, "is_secret"), is_secret="is_secret", pair=bigram
    )
    counts = np.zeros((2, len(_ALPHABET), len(_ALPHABET)))
    for is_secret, (first, second), count in (
        transitions.groupBy("is_secret", "pair").count().collect()
    ):
        counts[int(is_secret), _ALPHABET.index(first), _ALPHABET.index(second)] = count
    identifier_log_probs, secret_log_probs = map(_log_probabilities, counts)
    return MarkovModel(secret_log_probs - identifier_log_probs)


def build_labelled_samples(
    documents: DataFrame, sample_documents: int = 500
) -> DataFrame:
    """Generate synthetic ``(text, is_secret)`` training data from an unlabelled corpus.

    Negative samples are phrases from about ``sample_documents`` documents, plus as many built from ``CODE_WORDS``,
    formatted in common identifier styles. Each is paired with a positive sample: a hash in a common key encoding.
    """
    sample_modulus = documents.count() // sample_documents + 1
    sampled = documents.filter(F.xxhash64("doc_id", "text") % sample_modulus == 0)
    corpus_phrase = F.explode(
        F.regexp_extract_all(
            F.lower("text"), F.lit("(?<![a-z])[a-z]++(?: [a-z]++){2}"), 0
        )
    )
    phrases = project(sampled, phrase=corpus_phrase).withColumn(
        "id", F.xxhash64("phrase")
    )
    phrases = phrases.unionByName(
        sampled.sparkSession.range(0, _MIN_CODE_PHRASES, 1, 1), allowMissingColumns=True
    )
    code_words = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    code_phrase = F.concat_ws(
        " ",
        *[
            code_words[F.pmod(F.hash("id", F.lit(i)), len(CODE_WORDS))]
            for i in range(3)
        ],
    )
    phrases = project(
        phrases, phrase=F.explode(F.array_compact(F.array("phrase", code_phrase)))
    )
    pairs = project(
        phrases,
        ordinary=_choose_by_hash(_identifier_variants(F.col("phrase"))),
        secret=_choose_by_hash(_key_variants(F.md5("phrase"))),
    )
    return pairs.select(
        F.stack(F.lit(2), "ordinary", F.lit(False), "secret", F.lit(True)).alias(
            "text", "is_secret"
        )
    )


def find_secrets(
    documents: DataFrame,
    model: MarkovModel,
    min_length: int = 20,
    nats_per_character: float = 0.6,
    whole_matches: bool = False,
) -> DataFrame:
    """Scan each full ``text`` and add a ``secrets`` array of ``(start, kind, end)`` findings, without a shuffle.

    Positions are 0-based code point offsets, and ``end`` is exclusive. Findings are sorted by start, then by kind in
    ``RULES`` order, and may overlap. The model reports a ``random`` finding for each token of at least ``min_length``
    characters whose log-likelihood ratio reaches ``nats_per_character``, even if a rule also matched it. Null or
    empty text has no findings. Each input row produces one output row.

    By default a finding covers only the secret, which is what redaction removes. With ``whole_matches`` it covers the
    rule's entire match, so the finding for ``token = "..."`` starts at the name.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    findings = _detect_secrets(
        text, model, min_length, nats_per_character, whole_matches
    )
    return with_fields(documents, F.struct(findings.alias("secrets")))


def redact_secrets(documents: DataFrame, model: MarkovModel) -> DataFrame:
    """Replace the spans of ``text`` found by :func:`find_secrets` with ``REDACTED``, keeping all rows and columns."""
    scanned = find_secrets(documents.select(F.struct("*").alias("row"), "text"), model)
    text = F.col("row.text")
    secrets = F.col("secrets")
    redacted = F.when(F.size(secrets) > 0, _redact_spans(text, secrets)).otherwise(text)
    return scanned.select(F.col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _transition_ids(token: Column) -> Column:
    """Return the index of each character bigram in the flattened transition matrix."""
    char_ids = F.transform(
        F.split(token, ""),
        lambda character: F.position(character, F.lit(_ALPHABET)) - 1,
    )

    def encode_bigrams(ids: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(ids) - 1),
            lambda i: ids[i - 1] * len(_ALPHABET) + ids[i],
        )

    return let(char_ids, encode_bigrams)


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    membership = np.repeat(
        np.eye(len(_CHARACTER_CLASSES)),
        [len(members) for members in _CHARACTER_CLASSES],
        axis=0,
    )
    class_sizes = membership.sum(axis=0)
    class_counts = membership.T @ counts @ membership + class_sizes / len(_ALPHABET)
    class_probs = (
        membership
        @ (class_counts / class_counts.sum(axis=1, keepdims=True) / class_sizes)
        @ membership.T
    )
    char_probs = (counts + class_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return np.log((1 - _CLASS_SMOOTHING) * char_probs + _CLASS_SMOOTHING * class_probs)


def _choose_by_hash(choices: list[Column]) -> Column:
    return F.elt(
        F.pmod(F.hash("phrase", F.lit(len(choices))), len(choices)) + 1, *choices
    )


def _identifier_variants(phrase: Column) -> list[Column]:
    snake_case = F.translate(phrase, " ", "_")
    pascal_case = F.translate(F.initcap(phrase), " ", "")
    number = F.pmod(F.xxhash64(phrase), 3000).cast("string")
    numbered = [
        F.concat_ws("_", snake_case, number),
        F.replace(F.initcap(phrase), F.lit(" "), F.left(number, F.lit(2))),
    ]
    repeated_char = F.repeat(
        F.substr(
            F.lit(_ALPHABET), F.pmod(F.crc32(phrase), len(_ALPHABET)) + 1, F.lit(1)
        ),
        24,
    )
    joined = [F.translate(phrase, " ", separator) for separator in ("", "-", "/")]
    return [
        snake_case,
        F.upper(snake_case),
        pascal_case,
        *joined,
        *numbered,
        repeated_char,
    ]


def _key_variants(hex_digest: Column) -> list[Column]:
    base64 = F.base64(F.unhex(F.substring(hex_digest, 1, 30)))
    base62 = F.translate(base64, "+/", "")
    base36 = F.concat(
        *[F.conv(F.substring(hex_digest, start, 16), 16, 36) for start in (1, 17)]
    )
    return [
        hex_digest,
        F.upper(hex_digest),
        base36,
        F.lower(base36),
        base62,
        base64,
        F.translate(base64, "+/", "-_"),
    ]


def _detect_secrets(
    text: Column,
    model: MarkovModel,
    min_length: int,
    nats_per_character: float,
    whole_matches: bool,
) -> Column:
    def looks_random(token: Column) -> Column:
        return model.log_ratio(token) >= nats_per_character * F.length(token)

    def unpack_spans(spans: Column, kind_index: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.array(
                F.shiftright(span, 32), kind_index, span.bitwiseAND(0xFFFFFFFF)
            ),
        )

    token_rule = Rule(RANDOM, f"{_TOKEN_CHARACTER}{{{max(min_length, 2)},}}")
    model_spans = _find_rule_spans(text, token_rule, looks_random)
    spans_by_kind = F.array(
        *[_find_rule_spans(text, rule, whole_matches=whole_matches) for rule in RULES],
        model_spans,
    )
    findings = F.sort_array(F.flatten(F.transform(spans_by_kind, unpack_spans))).cast(
        "array<array<int>>"
    )
    kinds = F.lit([*(rule.kind for rule in RULES), RANDOM])
    return F.transform(
        findings,
        lambda finding: F.struct(
            finding[0].alias("start"),
            kinds[finding[1]].alias("kind"),
            finding[2].alias("end"),
        ),
    )


def _find_rule_spans(
    text: Column,
    rule: Rule,
    predicate: Callable[[Column], Column] = F.isnotnull,
    whole_matches: bool = False,
) -> Column:
    """Return the spans of a rule's accepted secrets, or of their whole matches, packed as ``start << 32 | end``.

    Spark doesn't expose match offsets, so they are derived from the cumulative lengths of the matches and the gaps
    between them. This is only evaluated for texts with an accepted match.
    """

    def length_if_accepted(secret: Column) -> Column:
        return F.when(
            (F.length(secret) >= rule.min_length) & predicate(secret), F.length(secret)
        )

    def match_length_if_accepted(secret_length: Column, match: Column) -> Column:
        return F.when(secret_length.isNotNull(), F.length(match))

    def locate_spans(lengths: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(lengths))
        matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
        ends = _running_totals(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        widths = (
            F.zip_with(lengths, matches, match_length_if_accepted)
            if whole_matches and rule.group
            else lengths
        )
        spans = F.zip_with(
            ends,
            widths,
            lambda end, width: F.shiftleft((end - width).cast("bigint"), 32) + end,
        )
        return F.when(F.exists(lengths, F.isnotnull), F.array_compact(spans)).otherwise(
            F.array()
        )

    return let(
        F.transform(
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group),
            length_if_accepted,
        ),
        locate_spans,
    )


def _running_totals(values: Column) -> Column:
    """Compute prefix sums of a non-empty array. Each append copies the array, so chunking keeps the copies small."""

    def prefix_sums(start: Column, numbers: Column) -> Column:
        return F.aggregate(
            numbers,
            F.array(start),
            lambda acc, n: F.array_append(acc, F.element_at(acc, -1) + n),
        )

    def split_into_chunks(numbers: Column) -> Column:
        offsets = F.sequence(
            F.lit(1), F.size(numbers), F.lit(_RUNNING_TOTAL_CHUNK_SIZE)
        )
        return F.transform(
            offsets, lambda offset: F.slice(numbers, offset, _RUNNING_TOTAL_CHUNK_SIZE)
        )

    def accumulate_chunks(chunks: Column) -> Column:
        chunk_sums = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda acc, n: acc + n)
        )
        starts = F.slice(prefix_sums(F.lit(0), chunk_sums), 1, F.size(chunks))
        return F.zip_with(
            starts,
            chunks,
            lambda start, chunk: F.slice(
                prefix_sums(start, chunk), 2, _RUNNING_TOTAL_CHUNK_SIZE
            ),
        )

    return F.flatten(let(let(values, split_into_chunks), accumulate_chunks))


def _redact_spans(text: Column, secrets: Column) -> Column:
    """Replace the spans in ``secrets`` with ``REDACTED``, merging any that overlap.

    With starts and ends sorted independently, the text to keep lies between the n-th end and the next start. Slicing
    is done in UTF-32, where an offset can be located without scanning the preceding text. A list of checksums has so
    many spans that rescanning it for each one would take hours.
    """
    ends = F.concat(F.array(F.lit(0)), F.sort_array(secrets["end"]))

    def extract_gaps(utf32_bytes: Column) -> Column:
        def decode_gap(end: Column, start: Column) -> Column:
            segment = F.substr(utf32_bytes, 4 * end + 1, 4 * (start - end))
            return F.when(
                start >= end,
                F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32"),
            )

        return F.zip_with(
            ends,
            F.array_append(secrets["start"], F.shiftright(F.length(utf32_bytes), 2)),
            decode_gap,
        )

    return F.array_join(let(F.encode(text, "UTF-32"), extract_gaps), REDACTED)
