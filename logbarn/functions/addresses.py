"""Client addresses: validation and canonical text, as Spark expressions.

IPv4 is four decimal octets (0-255, no leading zeros) and is printed as is.
IPv6 in any valid spelling is printed per RFC 5952: lower case, no leading
zeros in a group, and the first longest run of two or more zero groups
written as ``::``.  An IPv4-mapped address keeps its dotted tail
(``::ffff:1.2.3.4``).  Zone ids, brackets and anything else give null.

The work is staged in helper columns so that each intermediate value is
computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
#: Dotted IPv4 address without leading zeros.
IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"
_WORD = r"[1-9a-f][0-9a-f]{0,3}"
_WORDS = rf"(?:{_WORD}(?::{_WORD})*)?"
#: An address that is already canonical: IPv4, or IPv6 whose zero groups, two or more, are all behind one ``::``.
PLAIN = rf"{IPV4}|\A(?:{_WORD}(?::{_WORD}){{7}}|(?!::ffff:)(?!(?:[^:]*:){{7}}){_WORDS}::{_WORDS})\z"
#: One IPv6 group.
GROUP = r"\A[0-9a-f]{1,4}\z"


def _hex(x: Column) -> Column:
    return F.lower(F.conv(x.cast("string"), 10, 16))


def _empty() -> Column:
    return F.array().cast("array<string>")


def with_canonical_ip(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: the canonical text of the address in string column ``src``, or null."""
    s = F.col("_ip_s")
    df = df.withColumn("_ip_plain", F.col(src).rlike(PLAIN))
    df = df.withColumn("_ip_s", F.when(~F.col("_ip_plain"), F.lower(F.col(src))))

    # An IPv4 tail after the last ':' becomes two hex groups.
    tail = F.regexp_extract(s, r":([^:]*)\z", 1)
    head = F.regexp_extract(s, r"\A(.*:)[^:]*\z", 1)
    df = df.withColumn("_ip_tail", F.when(F.instr(s, ".") > 0, tail))
    octets = F.split(F.col("_ip_tail"), r"\.")
    o = [F.try_element_at(octets, F.lit(i)).cast("int") for i in range(1, 5)]
    tail_groups = F.concat(_hex(o[0] * 256 + o[1]), F.lit(":"), _hex(o[2] * 256 + o[3]))
    df = df.withColumn(
        "_ip_s6",
        F.when(F.col("_ip_tail").isNull(), s).when(F.col("_ip_tail").rlike(IPV4), F.concat(head, tail_groups)),
    )
    s6 = F.col("_ip_s6")
    df = df.withColumn(
        "_ip_halves",
        F.when(
            (F.instr(s, ":") > 0) & s6.rlike(r"\A[0-9a-f:]+\z") & (F.instr(s6, ":::") == 0),
            F.split(s6, "::", -1),
        ),
    )
    halves = F.col("_ip_halves")

    def groups_of(text: Column) -> Column:
        return F.when(text == "", _empty()).otherwise(F.split(text, ":", -1))

    df = df.withColumn("_ip_left", groups_of(F.try_element_at(halves, F.lit(1)))).withColumn(
        "_ip_right", F.when(F.size(halves) == 2, groups_of(F.try_element_at(halves, F.lit(2)))).otherwise(_empty())
    )
    left, right = F.col("_ip_left"), F.col("_ip_right")
    n_given = F.size(left) + F.size(right)
    compressed = F.size(halves) == 2
    valid = (
        halves.isNotNull()
        & (F.size(halves) <= 2)
        & F.when(compressed, n_given <= 7).otherwise(n_given == 8)
        & F.forall(F.concat(left, right), lambda g: g.rlike(GROUP))
    )
    padding = F.array_repeat(F.lit("0"), F.greatest(F.lit(8) - n_given, F.lit(0)))
    full = F.when(compressed, F.concat(left, padding, right)).otherwise(left)
    df = df.withColumn("_ip_words", F.when(valid, F.transform(full, lambda g: F.conv(g, 16, 10).cast("int"))))
    words = F.col("_ip_words")

    # IPv4-mapped: five zero groups, then ffff.
    w = [F.try_element_at(words, F.lit(i)) for i in range(1, 9)]
    mapped = (w[0] == 0) & (w[1] == 0) & (w[2] == 0) & (w[3] == 0) & (w[4] == 0) & (w[5] == 65535)
    dotted_tail = F.concat_ws(
        ".",
        (w[6] / 256).cast("int").cast("string"), (w[6] % 256).cast("string"),
        (w[7] / 256).cast("int").cast("string"), (w[7] % 256).cast("string"),
    )

    # Longest run of zero groups, the first one on ties: score = run * 16 + (15 - start).
    zero = F.transform(words, lambda x: x == 0)
    df = df.withColumn(
        "_ip_score",
        F.when(words.isNotNull(), F.array_max(
            F.transform(
                F.sequence(F.lit(0), F.lit(7)),
                lambda i: (
                    F.array_position(F.concat(F.slice(zero, i + 1, F.lit(8) - i), F.array(F.lit(False))), False) - 1
                ) * 16 + (F.lit(15) - i),
            )
        )),
    ).withColumn("_ip_hex", F.transform(words, lambda x: _hex(x)))
    score, hexes = F.col("_ip_score"), F.col("_ip_hex")
    run = (score / 16).cast("int")
    start = F.lit(15) - (score % 16)
    squeezed = F.concat(
        F.array_join(F.slice(hexes, F.lit(1), start), ":"),
        F.lit("::"),
        F.array_join(F.slice(hexes, start + run + 1, F.greatest(F.lit(8) - start - run, F.lit(0))), ":"),
    )
    text6 = (
        F.when(mapped, F.concat(F.lit("::ffff:"), dotted_tail))
        .when(run >= 2, squeezed)
        .otherwise(F.array_join(hexes, ":"))
    )
    df = df.withColumn(
        out,
        F.when(F.col("_ip_plain"), F.col(src)).when(words.isNotNull(), text6),
    )
    return df.drop("_ip_plain", "_ip_s", "_ip_tail", "_ip_s6", "_ip_halves", "_ip_left", "_ip_right", "_ip_words",
                   "_ip_score", "_ip_hex")
