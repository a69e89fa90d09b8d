"""Rule-based extraction of structured facts and their source sentences from free-text histories.

Each text is split into sentences of any length. Each sentence is reduced to its main claim by
removing asides, negated clauses and statements about the present. Each fact rule then matches its
cue patterns case-insensitively and captures the following phrase up to a terminator word. To
support a new phrasing, add a cue to ``FACT_RULES``.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from studbook.functions.sql import literal, aliased_columns, struct_of

_SENTENCE_END = (
    r"(?<!\b(?:mr|mrs|ms|dr|st|rev|capt|col|ca|\p{L}))[.!?]++(?:\s++|$)|;\s*+"
)

# Patterns removed from each sentence, in this order, before fact extraction.
_NEGATION = (
    r"(?:\b(?:not|never|neither|nor|no (?:proof|evidence|record|sign))\b|n['’]t\b)"
)
_CLAUSE_BREAK = r"(?:, | but | and (?=(?:was|is|it)\b))"
_DISCARD_PATTERNS = (
    r"^.*\b(?:is|are|was|proved) (?:false|untrue|unfounded|wrong|a myth|a legend)\b.*",
    r" ?\([^()]*+\)",
    r"^(?:although|though|despite|contrary to|according to)\b[^,]*+, ",
    r", (?:after|as|though|although|despite|according|with(?:out)?|\w+ly(?= and|,))\b(?! \d)"
    r".*?,(?= (?:in|by|for|to|around|during|about|before|from|bred|used)\b)",
    r" not (?:only|just)(?= )",
    r"(?<= )not (?:for|to|by|from|in|as) (?:(?! but ).)*+ but ",
    r",? (?:and |but )?(?:not|never|rather than) (?:for|to|by|from|in|as)\b[^,]*+",
    rf"(?:^|{_CLAUSE_BREAK})(?:(?!{_CLAUSE_BREAK}|{_NEGATION}).)*+{_NEGATION}(?:(?!{_CLAUSE_BREAK}).)*+",
    r"\b(?:today|now|nowadays|these days)\b(?!['’]s|[- ]extinct)(?:(?! but ).)*+",
)

_BREEDING_VERB = r"(?:bred|developed|created|raised|established|produced|perfected)"
_BREEDING_PHRASE = rf" (?:who )?(?:first |originally )?{_BREEDING_VERB} (?:it|them|th(?:e|is|ese) (?:breed|dog)s?)\b"
_ORIGIN_TERM = rf"(?:{_BREEDING_VERB}|originat\w++|origins?|arose|emerged|appeared|dat(?:es|ing)|birth|traced?s?)"
# Sentences with these terms describe events after the breed's origin, regardless of the verb.
_NO_REGISTRY_TERMS = r"^(?!.*\b(?:club|society|stud book|standard|registry)\b)"

_ORDINAL = r"(?:\d{1,2}(?:st|nd|rd|th)|[a-z-]*(?:first|second|third|th))"
_TIME = (
    rf"(?:(?:early|mid|late)[ -])?(?:(?<year>\d{{3,4}})(?:['’]?s)?|{_ORDINAL}[ -]century"
    r"|middle ages|antiquity|[a-z]++ (?:era|period|times|dynasty))\b"
)
_TIME_NON_CAPTURING = _TIME.replace("?<year>", "?:")
_TIME_PREPOSITION = r"(?:in|around|about|before|after|during|circa|by)"


def _phrase_pattern(*terminators: str, gap: str = " ") -> str:
    """Build a regex group that captures words up to punctuation or any of the ``terminators``."""
    word_pattern = rf"(?!(?:{'|'.join(terminators)})\b(?!-))[^ ,:]++"
    return f"({word_pattern}(?:{gap}{word_pattern})*+)"


_CLAUSE_START = "who|which|that|when|while|but(?! also)|because|until|and (?:was|is|it|has|later|then)"
_NAME_PHRASE = _phrase_pattern(
    _CLAUSE_START,
    _TIME_PREPOSITION,
    "for|to|from|at|as|with|on|through|using|over|and used",
)
_WORK_PHRASE = _phrase_pattern(
    _CLAUSE_START,
    rf"{_TIME_PREPOSITION} (?:the )?{_TIME_NON_CAPTURING}",
    "long ago|by(?! (?:night|day|scent))",
)
_ANCESTRY_TERMINATORS = (
    _CLAUSE_START,
    _TIME_PREPOSITION,
    "for|to|at|as|among|brought|kept|produced|gave",
)
_DOGS = _phrase_pattern(*_ANCESTRY_TERMINATORS)
_LISTED_DOGS = _phrase_pattern(*_ANCESTRY_TERMINATORS, gap=",? ")
# A breed that was crossed in a given year already existed, so this is an outcross, not its origin.
_OUTCROSS = r"(?<=\bit was |\bbreed was |\bdog was )crossed with (?=[^,]+? in \d{4}\b)"


@dataclass(frozen=True)
class FactRule:
    """Regex patterns for extracting one fact type from a claim."""

    cues: tuple[str, ...]
    """Patterns whose first group captures the phrase that states the fact."""
    details: str = "(?<value>.+)"
    """Pattern whose named groups extract the output fields from that phrase."""
    separator: str | None = None
    """Delimiter pattern for splitting a phrase that lists multiple facts."""


FACT_RULES = {
    "era": FactRule(
        (
            rf"{_NO_REGISTRY_TERMS}(?=.*\b{_ORIGIN_TERM}\b)(?:(?!\b(?:later|recogni[sz]ed|shown)\b).)*?"
            rf"\b(long ago|{_TIME_PREPOSITION} (?:the )?{_TIME_NON_CAPTURING}|(?<=to |from )(?:the )?{_TIME_NON_CAPTURING}"
            rf"|(?:the )?{_TIME_NON_CAPTURING}(?= saw | marks ))",
        ),
        r"(?<value>(?:\D*+(?<year>\d{3,4}))?.*)",
    ),
    "founders": FactRule(
        (
            rf"{_NO_REGISTRY_TERMS}(?>.*?\b{_BREEDING_VERB}\b).*? by (?!\w+ing\b|night|day|scent"
            rf"|(?:the )?{_TIME_NON_CAPTURING}){_NAME_PHRASE}",
            rf"\b(?:the (?:creation|work) of|credit\b.*? goes to|owes its \w++ to) {_NAME_PHRASE}",
            rf"{_NO_REGISTRY_TERMS}(?=.*{_BREEDING_PHRASE})(?:.*(?:, |\bthat |\bit was |\d ))?([^,]+?){_BREEDING_PHRASE}",
        ),
        r"^(?:the )?(?<value>.+?)(?: of (?<place>.+))?$",
    ),
    "original_work": FactRule(
        (
            rf"{_NO_REGISTRY_TERMS}(?>.*?(?<!later )\b(?:{_BREEDING_VERB}|kept|used|employed|trained|served)\b)"
            r".*? (?:for(?! centuries| generations| \S++ years)|to(?! the | an? | this )|as an?)"
            rf" {_WORK_PHRASE}",
            rf"\b(?:purpose|job|task|role|work) was (?:to )?{_WORK_PHRASE}",
            r"(?:^|, |that )(\w+ing\b[^,]*?) was its (?:first|original) (?:purpose|job|task)\b",
        ),
        separator=r" (?:and|but also) (?:to |for |(?=\w+ing ))",
    ),
    "ancestry": FactRule(
        (
            rf"\b(?:descend\w*+|derive[sd]|stems|{_BREEDING_VERB}) (?:\w+ly )?from {_DOGS}",
            rf"\b(?!{_OUTCROSS})(?:cross(?:ed|es)? (?:with|between|of)|descendants? of) {_DOGS}",
            rf"(?:(?:^|, |that |by )crossing|its (?:ancestry|descent|line) (?:back )?to) {_DOGS}",
            rf"\b(?:ancestors|forebears|ancestry) (?:include[sd]?|were|are) {_LISTED_DOGS}",
            rf"\bcounts {_DOGS} among its (?:ancestors|forebears)",
        ),
        r"^(?:the |an? )?(?<value>.+?)(?: from (?<place>.+))?$",
        separator=",? (?:and|(?:crossed )?with) |, ",
    ),
    "outcross": FactRule(
        (rf"{_OUTCROSS}([^,]+? in \d{{4}})\b",),
        r"^(?:the |an? )?(?<value>.+?)(?: from (?<place>.+?))? in (?<year>\d{4})$",
    ),
    "stud_book": FactRule(
        (r"\b(stud book was (?:opened|founded|established)\b.*)",),
        r"(?<value>stud book) was \w++(?: at (?<place>.+?))?(?: in (?<year>\d{3,4})|,|$)",
    ),
    "decline": FactRule(
        (
            r"\bonly (\d++ (?:dogs )?(?:were left|remained|survived) after .+)",
            r"\b(numbers (?:fell|dropped|declined|dwindled) (?:\w+ly )?after .+)",
        ),
        r"^(?<quantity>\d*+).*? after (?:an? |the )?(?<value>.+?)(?: in (?<year>\d{3,4})|,|$)",
    ),
    "keepers": FactRule((r"\bfamily of ([^,]+?) kept\b",)),
}

_FIELD_TYPES = {
    "value": "string",
    "place": "string",
    "year": "int",
    "quantity": "bigint",
}


def _case_insensitive_literal(pattern: str) -> str:
    return literal(f"(?iU){pattern}")


def _claim_expr(sentence: str) -> str:
    claim = (
        f"trim(regexp_replace({sentence}, {_case_insensitive_literal(r'\s++')}, ' '))"
    )
    for pattern in _DISCARD_PATTERNS:
        claim = f"regexp_replace({claim}, {_case_insensitive_literal(pattern)}, '')"
    return claim


def _fact_array_expr(fact_type: str, rule: FactRule) -> str:
    """Build a SQL array with one struct per fact that the rule matches in the ``claim`` column."""
    match_exprs = (
        f"regexp_extract_all(claim, {_case_insensitive_literal(cue)}, 1)"
        for cue in rule.cues
    )
    phrases_expr = f"concat({', '.join(match_exprs)})"
    if rule.separator:
        phrases_expr = f"flatten(transform({phrases_expr}, list -> split(list, {_case_insensitive_literal(rule.separator)})))"

    group_names = re.findall(r"\(\?<(\w+)>", rule.details)

    def extract_field(field: str) -> str:
        if field not in group_names:
            return "NULL"
        group_index = group_names.index(field) + 1
        return f"nullif(regexp_extract(phrase, {_case_insensitive_literal(rule.details)}, {group_index}), '')"

    field_exprs = {
        field: f"try_cast({extract_field(field)} AS {dtype})"
        for field, dtype in _FIELD_TYPES.items()
    }
    fact_struct = struct_of(fact=literal(fact_type), **field_exprs)
    return f"transform(array_distinct({phrases_expr}), phrase -> {fact_struct})"


def extract_facts(
    df: DataFrame, column: str = "history", keys: tuple[str, ...] = ("id", "breed_name")
) -> DataFrame:
    """Return one row per fact and distinct sentence in each full text, with the ``keys`` columns.

    ``fact`` is the fact type, ``value`` the extracted text and ``evidence`` the source sentence.
    ``place``, ``year`` and ``quantity`` are populated when the sentence provides them.
    """
    sentences_expr = f"explode(array_distinct(split({column}, {_case_insensitive_literal(_SENTENCE_END)})))"
    fact_arrays = ", ".join(
        _fact_array_expr(fact_type, rule) for fact_type, rule in FACT_RULES.items()
    )
    return (
        df.select(*keys, *aliased_columns(evidence=sentences_expr))
        .select("*", *aliased_columns(claim=_claim_expr("evidence")))
        .selectExpr(*keys, f"inline(concat({fact_arrays}))", "evidence")
        .filter("value IS NOT NULL")
    )
