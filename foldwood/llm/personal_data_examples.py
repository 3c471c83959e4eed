"""Synthetic training data for corpora without PII annotations.

Synthetic PII values and hard negatives (similar-looking non-PII strings) are inserted into corpus
excerpts. Prefer real annotations when available; ``fit_span_model`` takes both in the same schema.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwood.functions.expressions import array_literal

EXCERPT_CHARACTERS = 40
# Each wildcard in a format string is replaced with a random character from its character set.
WILDCARDS = {
    "#": "0123456789",
    "!": "23456789",
    "%": "0123456789abcdef",
    "~": "aeilmnorst",
}

_DATES = "1#/0!/19##|0!/2#/19##|19##-0!-1#|20##-0!-2#|2#.0!.19##|!/!/##"
_BARE_NUMBERS = "!########|!#########|!######|!##########"


class ExampleTemplate(NamedTuple):
    """A template for one PII ``kind`` (``None`` for negatives), with pipe-delimited options."""

    kind: str | None
    before: str
    formats: str
    after: str = ""


EXAMPLE_TEMPLATES = [
    ExampleTemplate(
        "mailbox",
        "|write to|email:|contact",
        "~~~~ [at] ~~~~~ [dot] org|~~.~~~(at)~~~~~~.com|~~~~# at ~~~~ dot co dot uk"
        "|~~~~~ at ~~~~~ dot com",
    ),
    ExampleTemplate(
        "host",
        "|client|IPv6 address|login from",
        "2001:%%%:%%%%::%%%|2a0%:%%%%:%%:%%%%:%%%:%%%%:%%%%:%%%|fe80::%%%%:%%%:%%%%:%%%%"
        "|2001:%%%::%",
    ),
    ExampleTemplate(
        "telephone",
        "||call|Tel.|phone:|mobile|reach me on|fax",
        "(!##) !##-####|!##-!##-####|!##.!##.####|0!# #### ####|0! ## ## ## ##|0!## #######",
    ),
    ExampleTemplate(
        "telephone",
        "call|Tel.|phone number:|cell",
        f"{_BARE_NUMBERS}|!## !## ####|!##-####",
    ),
    ExampleTemplate("ssn", "|SSN|social security number:", "!##-##-####|0##-##-####"),
    ExampleTemplate(
        "ssn", "SSN:|taxpayer id|social security no.", "!########|!## ## ####"
    ),
    ExampleTemplate(
        "account",
        "|IBAN|IBAN:|transfer to|account",
        "DE## #### #### #### #### ##|FR#########################|GB## ABCD #### #### #### ##"
        "|NL##ABCD##########",
    ),
    ExampleTemplate("birthdate", "born|born on|DOB:|date of birth|geboren am", _DATES),
    ExampleTemplate(None, "||on|updated|published|due by", _DATES),
    ExampleTemplate(
        None, "||order|invoice no.|ticket|total", _BARE_NUMBERS, "||views|bytes"
    ),
    ExampleTemplate(
        None, "order|part|serial|SKU|model", "!##-!##-####|!##-##-####|AB##########"
    ),
    ExampleTemplate(
        None, "|version|release|build", "!.#.#|1#.#.##|!.##.####|1#.##.###"
    ),
    ExampleTemplate(None, "|ISBN|pages", "978-#-####-####-#|1##-2##|19##-20##"),
    ExampleTemplate(
        None, "|total|about", "1# ### ###|!##.###.###|## ## ## ## ## ## ##", "|EUR|km"
    ),
    ExampleTemplate(None, "|at|after", "1#:2#:3#|0#:4#:0#|!:1#:2#"),
    ExampleTemplate(None, "|we", "~~~~~ at ~~~~~~.org|~~~~ at ~~~~.~~~"),
    ExampleTemplate(
        None, "|address", "1##.1#.1##.!#|!#.1##.!#.1##|1##.1##.1##.!|!##.!##.!##.!##"
    ),
]


def generate_synthetic_examples(
    docs: DataFrame,
    n_examples: int = 8_000,
    sample_docs: int = 500,
    seed: int = 0,
    text_col: str = "text",
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text`` and ``spans`` from up to ``sample_docs`` excerpts.

    Digits and ``@`` characters are stripped from the excerpts to avoid introducing unlabelled PII.
    If the corpus is empty, examples are generated without surrounding excerpts.
    """
    start = F.pmod(
        F.xxhash64(text_col),
        F.greatest(F.length(text_col) - EXCERPT_CHARACTERS, F.lit(1)),
    )
    excerpt = F.substring(text_col, start.cast("int") + 1, EXCERPT_CHARACTERS)
    excerpts = docs.select(
        F.translate(excerpt, "0123456789@", "").alias("text")
    ).dropna()
    excerpts = excerpts.orderBy(F.xxhash64("text")).limit(sample_docs).collect()
    contexts = array_literal(["", *(row.text for row in excerpts)], "string")

    def sample_element(options: Column, *salts: Column | str) -> Column:
        row_hash = F.xxhash64("id", F.lit(seed), *map(F.lit, salts))
        return options[F.pmod(row_hash, F.size(options)).cast("int")]

    def expand_wildcard(char: Column, idx: Column) -> Column:
        replacements = {
            wildcard: sample_element(array_literal(charset, "string"), idx)
            for wildcard, charset in WILDCARDS.items()
        }
        return F.coalesce(
            *(
                F.when(char == wildcard, value)
                for wildcard, value in replacements.items()
            ),
            char,
        )

    template_idx = (F.col("id") % len(EXAMPLE_TEMPLATES)).cast("int")
    kinds, *template_fields = zip(*EXAMPLE_TEMPLATES)
    prefix, value_format, suffix = (
        sample_element(
            F.split(array_literal(options, "string")[template_idx], r"\|"), salt
        )
        for options, salt in zip(template_fields, ("cue", "form", "unit"))
    )
    parts_df = docs.sparkSession.range(n_examples).select(
        array_literal(kinds, "string")[template_idx].alias("kind"),
        F.rtrim(F.concat_ws(" ", sample_element(contexts, "left"), prefix)).alias(
            "left"
        ),
        F.array_join(F.transform(F.split(value_format, ""), expand_wildcard), "").alias(
            "value"
        ),
        F.ltrim(F.concat_ws(" ", suffix, sample_element(contexts, "right"))).alias(
            "right"
        ),
    )
    start = F.length("left") + 1
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts_df.select(
        F.concat_ws(" ", "left", "value", "right").alias("text"),
        F.filter(F.array(span), lambda s: s.kind.isNotNull()).alias("spans"),
    )
