"""Candidate generation and feature extraction for PII spans. Candidates may overlap.

Every pattern is possessive or of bounded length, so matching takes linear time and cannot overflow the stack.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, struct

from tickloom.llm.pii.expressions import (
    extract_digits,
    exclusive_scan,
    let,
    luhn_checksum,
)

PII_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 32


class CandidateGenerator(NamedTuple):
    """A rule that extracts leftmost non-overlapping matches of `pattern` from texts that pass the `clue` prefilter.

    A match `c` that satisfies the SQL condition `certain` is always redacted. The others are scored by the model.
    """

    kind: str
    clue: str
    pattern: str
    certain: str = "false"


# Cheap checks that let most texts skip most patterns.
_PREFILTERS = {
    "has_digit": "text RLIKE '[0-9]'",
    "has_at_sign": "contains(text, '@')",
    "has_at": r"contains(text, '@') OR text RLIKE r'[ \[({](?i:at[\])}]|dot )'",
    "has_colon": "contains(text, ':')",
}

_NAME = r"[\p{L}\p{N}._%+-]"
_LABEL = r"[\p{L}\p{N}-]{1,63}+"
_DOT_PATTERN = r"(?: ?[\[({](?i:dot|\.)[\])}] ?| (?i:dot) |\.)"
_AT_PATTERN = r"(?: ?[\[({](?i:at|@)[\])}] ?| @ | (?i:at) (?=\S{1,63}+ (?i:dot) ))"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "has_at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        "has_digit",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(c.groups, part -> coalesce(try_cast(part AS INT) <= 255, false))",
    ),
    CandidateGenerator(
        "card",
        "has_digit",
        r"[0-9](?:[ -]?[0-9])++",
        "c.n_digits >= 16 AND c.passes_luhn",
    ),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "c.n_digits >= 8 AND c.n_digits <= 15",
    ),
    # Internationalized email addresses, and addresses obfuscated to evade scrapers.
    CandidateGenerator(
        "email",
        "has_at_sign",
        rf"(?<!{_NAME}){_NAME}{{1,64}}+@{_LABEL}(?:\.{_LABEL}){{0,8}}+",
    ),
    CandidateGenerator(
        "email",
        "has_at",
        rf"(?<!{_NAME}){_NAME}{{1,64}}+{_AT_PATTERN}{_LABEL}(?:{_DOT_PATTERN}{_LABEL}){{1,8}}+",
    ),
    # IPv6 addresses, and defanged IPv4 addresses with bracketed dots.
    CandidateGenerator(
        "ip",
        "has_colon",
        r"(?<![\w:])(?:\p{XDigit}{1,4}+::?+){2,7}+\p{XDigit}{1,4}+(?![\w:])",
    ),
    CandidateGenerator(
        "ip",
        "has_digit",
        r"\d(?<!\d\d)\d{0,2}+(?:(?:\[\.\]|\(\.\)|\.)\d{1,3}+){3}(?!\d)",
    ),
    # Card numbers that are shorter, mistyped, grouped differently or adjacent to other digits.
    CandidateGenerator("card", "has_digit", r"\d(?<!\w\d)\d{12,18}+(?!\w)"),
    CandidateGenerator(
        "card",
        "has_digit",
        r"\d(?<!\w\d)\d{3}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})(?!\w)",
    ),
    # Phone numbers in North American format (even when adjacent to other digits), then in any format.
    CandidateGenerator(
        "phone",
        "has_digit",
        r"(?=[+(\d])(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    ),
    CandidateGenerator(
        "phone", "has_digit", r"[+(\d](?<![\w.+].)[\d ()./-]{5,18}\d(?!\w)"
    ),
)

# Context words that typically precede each kind of PII, and those that precede non-PII numbers, in English, French,
# German and Spanish.
PII_CONTEXT_WORDS = {
    "email": "address contact correo courriel e-mail email kontakt mail write".split(),
    "ip": "client gateway host ip ipv6 login server serveur servidor".split(),
    "card": "amex card carte credit debit karte kreditkarte mastercard tarjeta visa".split(),
    "phone": "call cell dial fax handy mobile móvil phone tel telefon telephone teléfono téléphone whatsapp".split(),
}
NON_PII_CONTEXT_WORDS = "amount build code date id imei invoice isbn mac order price ref serial sku total tracking version".split()
UNITS = "bytes dollars eur euros items kg km ms people units usd views".split()


def _context_match_sql(words: list[str]) -> str:
    return rf"c.before RLIKE r'(?iU)\b(?:{'|'.join(words)})\b'"


def _char_count_sql(character: str) -> str:
    return f"length(c.value) - length(replace(c.value, '{character}'))"


# Model features for a candidate `c`: format features first, then context features.
FEATURES = {
    "kind": "c.kind",
    "generator": "c.generator",
    "length": "length(c.value)",
    "n_digits": "c.n_digits",
    "n_groups": "size(c.groups)",
    "first_group": "length(get(c.groups, 0))",
    "last_group": "length(try_element_at(c.groups, -1))",
    "shortest_group": "array_min(transform(c.groups, part -> length(part)))",
    "first_digit": "ascii(get(c.groups, 0)) - 47",
    "all_bytes": "forall(c.groups, part -> try_cast(part AS INT) <= 255)",
    "passes_luhn": "c.passes_luhn",
    "n_spaces": _char_count_sql(" "),
    "n_dots": _char_count_sql("."),
    "n_dashes": _char_count_sql("-"),
    "n_colons": _char_count_sql(":"),
    "has_double_colon": "contains(c.value, '::')",
    "has_plus": "startswith(c.value, '+')",
    "has_brackets": r"c.value RLIKE r'[\[({].{1,4}[\])}]'",
    "has_date": r"c.value RLIKE r'\b(?:(?:19|20)\d\d([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2(?:19|20)\d\d)\b'",
    "ends_in_domain": r"c.value RLIKE r'(?i)(?:\.|dot)[\])} ]{0,2}\p{L}{2,6}$'",
    "has_cue": f"CASE c.kind {' '.join(f'WHEN {i} THEN {_context_match_sql(PII_CONTEXT_WORDS[kind])}' for i, kind in enumerate(PII_KINDS))} END",
    "has_other_cue": _context_match_sql(NON_PII_CONTEXT_WORDS),
    "after_sign": "c.before RLIKE '[#$€£] ?$'",
    "before_unit": rf"c.after RLIKE r'(?i)^ ?(?:€|(?:{'|'.join(UNITS)})\b)'",
    "continues_number": r"c.before RLIKE r'\d[.,:/-]$' OR c.after RLIKE r'^[.,:/-]\d'",
    "next_to_number": r"c.before RLIKE r'\d $' OR c.after RLIKE r'^ \d'",
}


def _regex_matches_sql() -> str:
    """Build SQL for each generator's matches and the text around them, omitting generators with no match."""
    per_generator = (
        let(
            f"IF(size(found) > 0, ({PII_KINDS.index(kind)} AS kind, {generator_idx} AS generator, found AS found, "
            f"split(text, r'{pattern}') AS gaps), NULL)",
            found=f"IF({prefilter}, regexp_extract_all(text, r'{pattern}', 0), array())",
        )
        for generator_idx, (kind, prefilter, pattern, _) in enumerate(
            CANDIDATE_GENERATORS
        )
    )
    return f"filter(array({', '.join(per_generator)}), m -> m IS NOT NULL)"


def _candidate_spans_sql() -> str:
    """Build SQL that converts matches to candidate spans.

    Offsets are prefix sums of lengths and context comes from the text between matches, because seeking in UTF-8 takes
    linear time.
    """
    candidate = f"""(
        m.kind AS kind, m.generator AS generator, value AS value,
        passed[i] + steps[i] - length(value) AS start, passed[i] + steps[i] AS end,
        substr(concat(substr(coalesce(get(m.gaps, i - 1), ''), -{CONTEXT_CHARS}), ' ', m.gaps[i]), -{CONTEXT_CHARS})
            AS before,
        concat(substr(m.gaps[i + 1], 1, {CONTEXT_CHARS}), substr(coalesce(get(m.found, i + 1), ''), 1, 1)) AS after,
        regexp_extract_all(value, '[0-9]+', 0) AS groups,
        length(digits) AS n_digits,
        length(digits) >= 12 AND length(digits) <= 19 AND {luhn_checksum("digits")} % 10 = 0 AS passes_luhn
    )"""
    generator_spans = let(
        f"transform(m.found, (value, i) -> {let(candidate, digits=extract_digits('value'))})",
        steps="transform(m.found, (value, i) -> length(m.gaps[i]) + length(value))",
        passed=exclusive_scan("steps", "{} + {}"),
    )
    return f"flatten(transform(candidates, m -> {generator_spans}))"


def _candidate_features_sql() -> str:
    certain_cases = " ".join(
        f"WHEN {i} THEN {generator.certain}"
        for i, generator in enumerate(CANDIDATE_GENERATORS)
    )
    features = ", ".join(
        f"coalesce(int({feature}), 0)" for feature in FEATURES.values()
    )
    return (
        "transform(candidates, c -> (c.kind AS kind, c.start AS start, c.end AS end, "
        f"CASE c.generator {certain_cases} END AS certain, array({features}) AS features))"
    )


def with_candidates(documents: DataFrame) -> DataFrame:
    """Return each input row as a `row` struct, with its `text` (empty if null) and its PII `candidates`.

    A candidate has a `kind` index into `PII_KINDS`, `start` and exclusive `end` offsets in code points, a `certain`
    flag and a `features` array.
    """
    return (
        documents.select(
            struct("*").alias("row"), coalesce("text", lit("")).alias("text")
        )
        .selectExpr(
            "*",
            *(
                f"{condition} AS {prefilter}"
                for prefilter, condition in _PREFILTERS.items()
            ),
        )
        .selectExpr("row", "text", f"{_regex_matches_sql()} AS candidates")
        .selectExpr("row", "text", f"{_candidate_spans_sql()} AS candidates")
        .selectExpr("row", "text", f"{_candidate_features_sql()} AS candidates")
    )
