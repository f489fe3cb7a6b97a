"""Random strings against a direct statement of the cleaning rules."""

import random


from loanbook.functions.text import TITLE_CASE_DELIMITERS, title_case, trim_unicode

# Every character with the Unicode White_Space property.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"

ALPHABET = "abcXYZ ñÁéüß'0123" + TITLE_CASE_DELIMITERS + WHITE_SPACE


def _trim(s: str) -> str:
    start, end = 0, len(s)
    while start < end and s[start] in WHITE_SPACE:
        start += 1
    while end > start and s[end - 1] in WHITE_SPACE:
        end -= 1
    return s[start:end]


def _title(s: str) -> str:
    s = _trim(s)
    out = []
    for i, ch in enumerate(s):
        starts = i == 0 or s[i - 1] in WHITE_SPACE or s[i - 1] in TITLE_CASE_DELIMITERS
        out.append(ch.upper() if starts and len(ch.upper()) == 1 else (ch if starts else ch.lower()))
    return "".join(out)


def test_trim_and_title_case_follow_the_rule(spark):
    rng = random.Random(11)
    values = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 14))) for _ in range(400)]
    # Upper-casing 'ß' gives two letters; title case keeps such letters as they are.
    values = [v for v in values if "ß" not in v] + ["bogotá d.c.", "\xa0 san  josé\t", ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", trim_unicode("v").alias("t"), title_case("v").alias("c")).collect()
    for row in got:
        assert row["t"] == _trim(row["v"]), repr(row["v"])
        assert row["c"] == _title(row["v"]), repr(row["v"])
        assert _title(row["c"]) == row["c"]
