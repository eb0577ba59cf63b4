"""URL allow and block rules, matched in a single pass by a bit-parallel Shift-And automaton.

Each glob character is one bit of a state vector that spans as many 64-bit words as needed. A step
shifts the state and masks it with the bits that accept the next character; a star is a self-loop that
keeps its bit set (Navarro and Raffinot, "Flexible Pattern Matching in Strings", 2002). There is no
backtracking and no shuffle. Mask size depends only on the rules, not on the data.

Globs are matched against the whole canonical URL, which is the host followed by the path:

    *   any characters except `/`     **  any characters
    ?   one character except `/`      \\   escapes the next character
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, concat, regexp_extract, translate

from facetwire.llm.rows import pack, text_or_empty, unpack_row

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
GLOB_TOKEN_PATTERN = re.compile(r"\\.|\*\*|.", re.DOTALL)
WILDCARDS = ("*", "**")
WORD_BITS = 64
# URLs are matched in batches sized so that their state vectors fit in this many words.
STATE_WORDS = 1 << 17


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks URLs matching any of its globs."""

    name: str
    verdict: str
    globs: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


def glob_rule(verdict: str, glob: str) -> UrlRule:
    return UrlRule(glob, verdict, (glob,))


def site_rule(verdict: str, host: str, path: str = "") -> UrlRule:
    """Build a rule for a host and its subdomains, optionally restricted to a path prefix."""
    if path and not path.startswith("/"):
        raise ValueError(f"a path starts with a slash, unlike {path!r}")
    name = host.encode().lower().decode() + path
    escaped = re.sub(r"[\\*?]", r"\\\g<0>", name)
    suffixes = ("**",) if path else ("", "/**")
    return UrlRule(
        name,
        verdict,
        tuple(
            prefix + escaped + suffix for prefix in ("", "*.") for suffix in suffixes
        ),
    )


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the matching `rule`, and its `verdict`.

    The host follows the first `://` and is ASCII-lowercased; the path follows it up to `?` or `#`.
    Both are empty if the URL is null or has no `://`. If several rules match, precedence is longest
    name, then block over allow, then input order. If none matches, the rule is null and the verdict
    is `default`. Rows are evaluated independently, including duplicates. Input columns are kept
    unless an output column has the same name.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    automaton = GlobAutomaton([glob for rule in sorted_rules for glob in rule.globs])
    outcomes = pa.array(
        [
            *((rule.name, rule.verdict) for rule in sorted_rules for _ in rule.globs),
            (None, default),
        ],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )

    @arrow_udf("rule string, verdict string")
    def match_rules(urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_matches(urls.to_pylist()))

    host, path = (
        regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pack(
        pages,
        host=translate(host, string.ascii_uppercase, string.ascii_lowercase),
        path=path,
    )
    evaluated = parsed.withColumn(
        "outcome", match_rules(concat("host", "path"))
    ).select("*", "outcome.*")
    return unpack_row(evaluated, "host", "path", "rule", "verdict")


class GlobAutomaton:
    """Shift-And automaton that packs globs consecutively, each as a start bit plus one bit per character.

    No transition enters a start bit, so state never leaks from one glob to the next. The masks
    have one row per character used in the globs, and a final row for all other characters.
    """

    def __init__(self, globs: Sequence[str]) -> None:
        tokens = [GLOB_TOKEN_PATTERN.findall(glob) for glob in globs]
        self.alphabet = np.array(sorted(map(ord, {"/", *"".join(globs)})), np.uint32)
        self.last_bits = (
            np.cumsum(
                [1 + sum(token not in WILDCARDS for token in glob) for glob in tokens],
                dtype=int,
            )
            - 1
        )
        num_words = self.last_bits.max(initial=0) // WORD_BITS + 1
        self.starts, self.ends = np.zeros((2, num_words), np.uint64)
        self.enter, self.stay = np.zeros(
            (2, len(self.alphabet) + 1, num_words), np.uint64
        )

        row_by_char = {chr(code): row for row, code in enumerate(self.alphabet)}
        not_slash = np.arange(len(self.enter)) != row_by_char["/"]
        bit = 0
        for glob in tokens:
            _set_bit(self.starts, ..., bit)
            for token in glob:
                if token in WILDCARDS:
                    _set_bit(self.stay, not_slash if token == "*" else ..., bit)
                else:
                    bit += 1
                    _set_bit(
                        self.enter,
                        not_slash if token == "?" else row_by_char[token[-1]],
                        bit,
                    )
            _set_bit(self.ends, ..., bit)
            bit += 1

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching glob for each text, or the number of globs if none matches."""
        length_order = np.argsort([-len(text) for text in texts])
        matches = np.empty(len(texts), np.int64)
        batch_size = max(1, STATE_WORDS // len(self.starts))
        for start in range(0, len(texts), batch_size):
            batch = length_order[start : start + batch_size]
            accepted = self._final_states([texts[index] for index in batch]) & self.ends
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(batch)), word_index]
            lowest_set_bit = word_index * WORD_BITS + np.bitwise_count(
                ~bits & (bits - np.uint64(1))
            )
            matches[batch] = np.where(
                bits != 0,
                np.searchsorted(self.last_bits, lowest_set_bit),
                len(self.last_bits),
            )
        return matches

    def _final_states(self, texts_longest_first: Sequence[str]) -> np.ndarray:
        codes = np.frombuffer("".join(texts_longest_first).encode("utf-32-le"), "<u4")
        symbols = np.where(
            np.isin(codes, self.alphabet),
            np.searchsorted(self.alphabet, codes),
            len(self.alphabet),
        )
        lengths = np.array([len(text) for text in texts_longest_first])
        offsets = np.cumsum(lengths) - lengths
        states = np.tile(self.starts, (len(lengths), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:num_active]
            symbol = symbols[offsets[:num_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> (WORD_BITS - 1)
            states[:num_active] = (shifted & self.enter[symbol]) | (
                state & self.stay[symbol]
            )
        return states


def _set_bit(masks: np.ndarray, rows, bit: int) -> None:
    masks[rows, bit // WORD_BITS] |= np.uint64(1 << bit % WORD_BITS)
