"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences, each normalised sentence is mapped to the IDs of the catalog patterns it
matches, and ordered rules are matched against the ID sequence. Everything runs as row-level Spark
expressions with no shuffle, and texts without legal keywords are skipped after a keyword scan.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugefold.functions.columns import with_columns_evaluated_once
from gaugefold.llm.license_catalog import (
    CATEGORIES,
    NEGATION_PATTERN,
    LEGAL_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LICENSE_HINT_PATTERN,
    LicenseRule,
)
from gaugefold.llm.texts import whole_text

PROSE = "prose"
UNKNOWN = "unknown"
DENIED = "denial"

# Notices are line-wrapped, so a single newline is not a sentence boundary, but a line without words is.
_SENTENCE_END = (
    r"[.!?](?<!\b[vV]\.)(?<!\b(?:Inc|Ltd)\.)\s|:[ \t\r]*\n|\n[ \t\r*#/;-]*\n"
)
# Regex quantifier for each rule step suffix. The upper bound keeps matching linear on repeated lines.
_QUANTIFIERS = {"?": "?", "*": "{0,16}"}


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    legal_keywords: Sequence[str] = LEGAL_KEYWORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``licenses`` in text order and their most restrictive ``category``.

    ``sentence_ids`` lists the matched sentences in order, and ``unknown_sentences`` counts those that mention
    licensing but are not in the catalog. If no licence is found, the category is ``unknown`` when there are
    such sentences and ``none`` otherwise, including for null and empty texts. Long texts are not truncated.
    Duplicate rows and null IDs each get a result, other columns are ignored, and empty input returns no rows.
    """

    def has_legal_keyword(text: Column) -> Column:
        return _evaluate_once(
            F.lower(text),
            lambda lower: reduce(or_, map(lower.contains, legal_keywords)),
        )

    def classify_sentence(sentence: Column) -> Column:
        matched_ids = _evaluate_once(
            _normalise_sentence(sentence),
            lambda normalised: _match_sentence_ids(normalised, sentence_patterns),
        )
        return F.when(has_legal_keyword(sentence), matched_ids).when(
            sentence.rlike(r"\p{L}"), PROSE
        )

    text = F.col("text")
    sequence = F.when(
        has_legal_keyword(text),
        F.array_join(F.transform(F.split(text, _SENTENCE_END), classify_sentence), " "),
    )
    texts = docs.select("doc_id", whole_text("text").alias("text"))
    sequences = with_columns_evaluated_once(
        texts, sequence=sequence.otherwise("")
    ).drop("text")
    with_licenses = with_columns_evaluated_once(
        sequences, licenses=_apply_rules(F.col("sequence"), rules)
    )

    sentence_ids = F.filter(
        F.split("sequence", " "), lambda sentence_id: ~sentence_id.isin("", PROSE)
    )
    unknown_count = F.size(
        F.filter(sentence_ids, lambda sentence_id: sentence_id == UNKNOWN)
    )
    fallback_category = F.when(unknown_count > 0, UNKNOWN).otherwise("none")
    return with_licenses.select(
        "doc_id",
        "licenses",
        F.coalesce(
            _get_strictest_category(F.col("licenses"), rules), fallback_category
        ).alias("category"),
        F.array_remove(sentence_ids, UNKNOWN).alias("sentence_ids"),
        unknown_count.alias("unknown_sentences"),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = F.replace(
        F.regexp_replace(F.lower(sentence), r"[^\p{L}0-9]+", " "),
        F.lit("licence"),
        F.lit("license"),
    )
    return F.trim(
        F.regexp_replace(cleaned, r"(?: version | v ?|(?<=gpl)v)(?=[0-9])", " ")
    )


def _match_sentence_ids(
    normalised: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the space-separated IDs of the patterns that match a sentence, in catalog order."""
    matched_ids = F.concat_ws(
        " ",
        *(
            F.when(normalised.rlike(pattern), name)
            for name, pattern in sentence_patterns.items()
        ),
    )
    fallback = F.when(normalised.rlike(LICENSE_HINT_PATTERN), UNKNOWN).otherwise(PROSE)
    sentence_ids = _evaluate_once(
        matched_ids, lambda ids: F.when(ids != "", ids).otherwise(fallback)
    )
    return F.when(normalised.rlike(NEGATION_PATTERN), DENIED).otherwise(sentence_ids)


def _apply_rules(sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order and return the distinct licences matched.

    Each rule replaces the sentence IDs it matches with its licence. One prose sentence is allowed between steps.
    """

    def build_pattern(rule: LicenseRule) -> str:
        steps = (
            (step.rstrip("?*"), _QUANTIFIERS.get(step[-1], ""))
            for step in rule.sentences.split()
        )
        return "".join(
            rf"(?: (?:{ids})\b(?: {PROSE}\b)?){quantifier}" for ids, quantifier in steps
        )

    def get_required_id(rule: LicenseRule) -> str:
        """Return a sentence ID the rule requires, or an empty string. Used to skip rules that cannot match."""
        return next(filter(str.isidentifier, rule.sentences.split()), "")

    def apply_rule(acc: Column, rule: Column) -> Column:
        return F.when(
            acc.contains(rule[2]), F.regexp_replace(acc, rule[0], rule[1])
        ).otherwise(acc)

    rule_table = F.lit(
        [
            [build_pattern(rule), f" <{rule.license}>", get_required_id(rule)]
            for rule in rules
        ]
    )
    rewritten = F.when(
        sequence != "",
        F.aggregate(rule_table, F.concat(F.lit(" "), sequence), apply_rule),
    ).otherwise("")
    return F.array_distinct(F.regexp_extract_all(rewritten, F.lit("<([^>]+)>")))


def _get_strictest_category(licenses: Column, rules: Sequence[LicenseRule]) -> Column:
    ranks = {rule.license: CATEGORIES.index(rule.category) for rule in rules}
    rank_map = F.map_from_arrays(F.lit(list(ranks)), F.lit(list(ranks.values())))
    return F.get(
        F.lit(list(CATEGORIES)),
        F.array_max(F.transform(licenses, lambda name: rank_map[name])),
    )
