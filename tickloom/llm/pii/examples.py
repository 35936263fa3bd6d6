"""Synthetic PII and hard negatives for training the detector when no labelled data is available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickloom.llm.pii.candidates import PII_CONTEXT_WORDS, NON_PII_CONTEXT_WORDS, UNITS
from tickloom.llm.pii.expressions import extract_digits, luhn_checksum

# Format placeholders: # is any digit, N a digit from 2 to 9, X a hex digit, W a word and L a Luhn check digit.
# Formats that are PII regardless of context:
UNAMBIGUOUS_FORMATS = {
    "email": [
        "W.Wé@W.org",
        "Wü##@Wö.de",
        "ñW@W.W.es",
        "W [at] W [dot] com",
        "W.W(at)W.net",
        "W (at) W (dot) co (dot) uk",
        "W at W dot org",
        "W## AT W DOT com",
        "W @ W.com",
        "W{at}W.fr",
    ],
    "ip": [
        "XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX",
        "2001:db8::XXXX",
        "fe80::XXXX:XXXX:XXX:XXXX",
        "2XXX:XXX:X:XX:XXXX:X:XXX:X",
        "2XXX:XXX:XX::X",
        "1##[.]N#[.]1##[.]#",
        "N#.#.1##[.]N#",
        "1##(.)1##(.)#(.)1##",
    ],
    "card": [
        "4##############L",
        "5##############L",
        "4### #### #### ###L",
        "5###-####-####-###L",
        "4###.####.####.###L",
        "37## ###### ####L",
        "34##-######-####L",
        "37############L",
        "36## ###### ###L",
    ],
    "phone": [
        "(N##) N##-####",
        "(N##)N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "+1 (###) N##-####",
        "+1 N## N## ####",
        "0N ## ## ## ##",
        "0N.##.##.##.##",
        "0N# #### ####",
        "(0N#) #######",
        "0N##/######",
        "+N# (0)N#/######",
    ],
}
# Formats that are PII only when preceded by a context word:
AMBIGUOUS_FORMATS = {
    "card": ["################", "###############", "#### #### #### ####"],
    "phone": [
        "N#########",
        "0##########",
        "N## ### ###",
        "N##-####",
        "N## ## ## ##",
        "N## ### ####",
        "#### ####",
    ],
}
# Formats that are never PII: dates, times, amounts, ISBNs, versions, coordinates, MAC addresses, etc.
HARD_NEGATIVE_FORMATS = [
    "20##-0N-1#",
    "1#.0N.19##",
    "0N/1#/20##",
    "20##-0N-2# 1#:3#",
    "19##-20##",
    "(19##-19##)",
    "1#:3#:4#",
    "#:0#:1#",
    "20##0N1#",
    "17########",
    "17###########",
    "N ### ###",
    "N#.###.###",
    "N###.####",
    "N#####.##",
    "0.########",
    "978-#-###-#####-#",
    "#-###-#####-#",
    "978##########",
    "#.##.#.####",
    "#.#.####.###",
    "3##.N##.4##.N#",
    "N#.###### #.######",
    "XX:XX:XX:XX:XX:XX",
    "#####-####",
    "# # # # # #",
    "## ### # ## ####",
    "1##.N#.1##.N#",
    "1##.1##.1##.1##",
    "N#.#.N#.#",
    "######## ########",
    "####################",
    "#######",
    "########",
    "W@W",
    "W@latest",
    "W@#",
    "N# @ N.##",
    "W @ N#.##",
    "XXXXXXXX-XXXX-XXXX-XXXX-XXXXXXXXXXXX",
    "add::be:a",
]
_FILLER_TOKENS = (
    "al ber con de ein for in la les mar nor of on par ri sol the to und was".split()
)
_ENDINGS = ["", ".", ", ", "!", ")", "\n", " | ", " "]


def _random_choice_sql(options: list[str], seed: str) -> str:
    return f"elt(1 + pmod(hash(id, {seed}), {len(options)}), {', '.join(map(repr, options))})"


def _random_phrase_sql(seed: str, max_tokens: int, separator: str) -> str:
    indices = f"sequence(0, pmod(hash(id, {seed}), {max_tokens}))"
    return f"array_join(transform({indices}, part -> {_random_choice_sql(_FILLER_TOKENS, f'{seed}, part')}), '{separator}')"


def _build_example_templates() -> list[str]:
    """Build `format~kind~cue` templates. The cue selects the context words: a PII kind, "other", or empty for none."""
    templates = [
        (fmt, "", cue) for fmt in HARD_NEGATIVE_FORMATS for cue in ("", "other")
    ]
    templates += [(fmt, "", "phone") for fmt in HARD_NEGATIVE_FORMATS[:8]]
    templates += [
        (fmt, kind, cue)
        for kind, formats in UNAMBIGUOUS_FORMATS.items()
        for fmt in formats
        for cue in ("", kind)
    ]
    for kind, formats in AMBIGUOUS_FORMATS.items():
        templates += [
            (fmt, *variant)
            for fmt in formats
            for variant in ((kind, kind), ("", ""), ("", "other"))
        ]
    return ["~".join(template) for template in templates]


def generate_synthetic_examples(spark: SparkSession, per_recipe: int = 24) -> DataFrame:
    """Generate deterministic examples with `text` and ground-truth `spans` (`kind`, `start`, `end`)."""
    templates = _build_example_templates()
    placeholder_sql = (
        "CASE symbol WHEN '#' THEN string(pmod(xxhash64(id, i), 10)) "
        "WHEN 'N' THEN string(2 + pmod(xxhash64(id, i), 8)) "
        f"WHEN 'X' THEN lower(hex(pmod(xxhash64(id, i), 16))) WHEN 'W' THEN {_random_phrase_sql('i', 3, '')} ELSE symbol END"
    )
    check_digit = f"""string(pmod(-{luhn_checksum(extract_digits("replace(value, 'L', '0')"))}, 10))"""
    context_words = {**PII_CONTEXT_WORDS, "other": NON_PII_CONTEXT_WORDS}
    cue_cases = " ".join(
        f"WHEN '{name}' THEN {_random_choice_sql(words, '-1')}"
        for name, words in context_words.items()
    )
    prefix_sql = f"coalesce(CASE cue {cue_cases} END || {_random_choice_sql([' ', ': ', ' is ', ' no. ', ' me on '], '-2')}, '')"
    # Optional suffix: another number after a PII value, or a unit after a non-PII value.
    suffix_sql = f"IF(kind = '', {_random_choice_sql(UNITS, '-3')}, 100 + pmod(hash(id), 100) || '.0.' || id % 256 || '.1')"
    return (
        spark.range(len(templates) * per_recipe)
        .withColumn(
            "recipe",
            expr(
                f"split(elt(int(1 + id % {len(templates)}), {', '.join(map(repr, templates))}), '~')"
            ),
        )
        .selectExpr(
            "id",
            "recipe[1] AS kind",
            "recipe[2] AS cue",
            f"array_join(transform(split(recipe[0], ''), (symbol, i) -> {placeholder_sql}), '') AS value",
        )
        .selectExpr(
            "kind",
            f"concat({_random_phrase_sql('-4', 6, ' ')}, ' ', {prefix_sql}) AS before",
            f"replace(value, 'L', {check_digit}) AS value",
            f"concat(IF(pmod(hash(id, -5), 4) = 0, ' ' || {suffix_sql}, ''), {_random_choice_sql(_ENDINGS, '-6')}, ' ', "
            f"{_random_phrase_sql('-7', 4, ' ')}) AS after",
        )
        .selectExpr(
            "concat(before, value, after) AS text",
            "filter(array((kind, length(before) AS start, length(before) + length(value) AS end)), s -> s.kind != '')"
            " AS spans",
        )
    )
