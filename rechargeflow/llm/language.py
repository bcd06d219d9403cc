"""Language identification by cross-parsing.

A text is cut into phrases, each the longest string that occurs in a sample of
a language. The language whose sample explains the text in the fewest phrases
wins. Samples are kept as suffix automata, which recognise all their substrings.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BLOCK = 256
TOGETHER = 2_000_000
#: So many letters have a symbol of their own; rarer ones are written with three, of at most 52 values each.
MOST_LETTERS = 94
NOTHING = 255


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the automaton whose paths from state 0 are the substrings of ``text``."""
    go: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in text.tolist():
        new = len(go)
        go.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in go[p]:
            go[p][c] = new
            p = link[p]
        if p >= 0:
            q = go[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                clone = len(go)
                go.append(dict(go[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and go[p].get(c) == q:
                    go[p][c] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    return go


@dataclass
class LanguageModel:
    """Languages with their parsing tables.

    ``symbols`` maps code points to one or three table columns, filled up with
    ``NOTHING``: 0 for what is no letter, then the samples' letters, each
    written differently, and one column for letters that no sample has.
    ``tables[k][state, symbol]`` is twice the next state, plus 1 where a new
    phrase begins. ``bits[k]`` is what naming one phrase of the sample costs.
    """

    languages: list[str]
    symbols: np.ndarray
    tables: list[np.ndarray]
    bits: list[float]

    def encode(self, text: str) -> np.ndarray:
        """Symbols of the lower-cased text; runs of non-letters count as one."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
        codes = self.symbols[points].ravel()
        if self.symbols.shape[1] > 1:
            codes = codes[codes != NOTHING]
        return codes[(codes != 0) | (np.concatenate([[1], codes[:-1]]) != 0)]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of each encoded text (rows) in each language (columns).

        Long texts are parsed in blocks of ``BLOCK`` symbols, side by side, each as
        if a phrase began there. Blocks are then parsed again from where the one before
        really ended, until they meet their first parse; from there on both agree.
        """
        parts = np.array([-(-len(t) // BLOCK) for t in texts], np.int64)
        owner = np.repeat(np.arange(len(texts)), parts)
        if not len(owner):
            return np.zeros((len(texts), len(self.tables)))
        blocks = [t[s : s + BLOCK] for t in texts for s in range(0, len(t), BLOCK)]
        sizes = np.array([len(b) for b in blocks])
        by_size = np.argsort(-sizes, kind="stable")
        row_of = np.argsort(by_size)
        grid = np.zeros((len(blocks), BLOCK), np.uint8)
        for row, n in enumerate(by_size.tolist()):
            grid[row, : sizes[n]] = blocks[n]
        grid = np.ascontiguousarray(grid.T)
        sizes = sizes[by_size]
        open_rows = np.searchsorted(-sizes, -np.arange(BLOCK), side="left")
        follows = owner[by_size] == np.append(-1, owner[:-1])[by_size]
        before = row_of[np.maximum(by_size - 1, 0)]
        out = np.zeros((len(texts), len(self.tables)))
        for k, table in enumerate(self.tables):
            width, flat = table.shape[1], table.ravel()
            trail = np.zeros((BLOCK, len(blocks)), np.int32)
            state = np.zeros(len(blocks), np.int64)
            for step in range(BLOCK):
                rows = open_rows[step]
                if not rows:
                    break
                found = flat[state[:rows] * width + grid[step, :rows]]
                trail[step, :rows] = found
                state[:rows] = found >> 1
            begun = np.zeros(len(blocks), np.int64)
            while True:
                ends = trail[sizes - 1, np.arange(len(blocks))] >> 1
                begins = np.where(follows, ends[before], 0)
                rows = np.flatnonzero(begins != begun)
                if not len(rows):
                    break
                begun, state = begins, begins[rows]
                for step in range(BLOCK):
                    found, was = flat[state * width + grid[step, rows]], trail[step, rows]
                    trail[step, rows] = found
                    apart = (found >> 1 != was >> 1) & (sizes[rows] > step + 1)
                    rows, state = rows[apart], (found >> 1)[apart]
                    if not len(rows):
                        break
            out[:, k] = np.bincount(owner[by_size], (trail & 1).sum(axis=0), len(texts))
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and how far it leads, from 0 to 1."""
        names, scores = [], np.zeros(len(texts))
        codes = [self.encode(t or "") for t in texts]
        cost = self.phrases(codes) * np.array(self.bits)
        for n, row in enumerate(codes):
            if not self.languages or not row.any():
                names.append(UNKNOWN)
                continue
            first = np.argsort(cost[n], kind="stable")
            names.append(self.languages[first[0]])
            scores[n] = 1 - cost[n, first[0]] / cost[n, first[1]] if len(first) > 1 else 1
        return names, scores


def build_model(samples: dict[str, str]) -> LanguageModel:
    """Fit the model to one text per language."""
    languages = sorted(samples)
    letters = Counter(c for t in samples.values() for c in t.lower() if c.isalpha())
    points = np.arange(0x110000, dtype="<u4")
    alphabetic = np.array([chr(p).isalpha() for p in points.tolist()])
    ranked = sorted(letters, key=lambda c: (-letters[c], c))
    common, rare = sorted(ranked[:MOST_LETTERS]), sorted(ranked[MOST_LETTERS:])
    other = len(common) + 1
    symbols = np.full((len(points), 3 if rare else 1), NOTHING, np.uint8)
    symbols[:, 0] = np.where(alphabetic, other, 0)
    for n, letter in enumerate(common):
        symbols[ord(letter), 0] = n + 1
    base = next(b for b in range(1, 53) if b**3 >= len(rare))
    for n, letter in enumerate(rare):
        symbols[ord(letter)] = [other + 1 + n // base**2, other + 1 + base + n // base % base, other + 1 + 2 * base + n % base]
    width = other + 1 + (3 * base if rare else 0)
    model = LanguageModel(languages, symbols, [], [])
    for language in languages:
        text = model.encode(samples[language])
        go = suffix_automaton(text)
        restart = np.ones(width, np.int32)
        for c, to in go[0].items():
            restart[c] = 2 * to + 1
        table = np.tile(restart, (len(go), 1))
        for state, moves in enumerate(go[1:], 1):
            for c, to in moves.items():
                table[state, c] = 2 * to
        model.tables.append(table)
        model.bits.append(math.log2(len(text) + 2))
    return model


def fit_languages(
    docs: DataFrame,
    usable: Column,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    sample_docs: int = 60,
    sample_chars: int = 30_000,
    most_chars: int = 4_000,
) -> LanguageModel:
    """Learn from a bounded sample of the rows that ``usable`` allows.

    About ``sample_docs`` texts per language are drawn by a hash of the id and joined
    up to ``sample_chars`` characters; of a text over ``most_chars`` characters a stretch
    of that length counts, from a place drawn by the hash. These bounds hold at any table
    size, and every language that has a text is learned. The shares that are broadcast
    are one row per language, far smaller than what the model holds of each.
    """
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("language sample")), F.lit(1 << 30)) / (1 << 30)
    rows = docs.where(usable & F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), draw.alias("draw"),
        F.pmod(F.xxhash64(F.lit("stretch"), F.col(id_col)), F.greatest(F.length(text_col) - most_chars + 1, F.lit(1))).alias("start"),
    )
    # A language's rarest draw is always in, so that a language with few texts is not missed.
    sizes = rows.groupBy("lang").agg(
        F.greatest(F.lit(float(sample_docs)) / F.count("*"), F.min("draw")).alias("share")
    )
    drawn = rows.join(F.broadcast(sizes), "lang").where("draw <= share")
    drawn = drawn.select("lang", "draw", F.substring(F.col("text"), F.col("start").cast("int") + 1, F.lit(most_chars)).alias("text")).collect()
    samples: dict[str, str] = {}
    for lang, _, text in sorted(drawn, key=tuple):
        if len(so_far := samples.get(lang, "")) < sample_chars:
            samples[lang] = so_far + "\n" + text[: sample_chars - len(so_far)]
    return build_model(samples)


def identify(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """(id, ``lang_pred``, ``score``) for every row, from its whole text.

    ``score`` is 0 where the best two languages need equally much, and nears 1
    as the best needs less. A null text or one without letters is ``und``, score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names: list[str] = []
            scores: list[np.ndarray] = []
            texts: list[str | None] = []
            chars = 0
            for n, t in enumerate(b["text"], 1):
                texts.append(t.as_py())
                chars += len(texts[-1] or "")
                if chars >= TOGETHER or n == b.num_rows:
                    some, how = shared.value.predict(texts)
                    names += some
                    scores.append(how)
                    texts, chars = [], 0
            yield pa.RecordBatch.from_arrays(
                [b["id"], pa.array(names, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["id", "lang_pred", "score"]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double")
    return out.withColumnRenamed("id", id_col)
