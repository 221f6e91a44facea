"""Count the tokens of texts under a unigram vocabulary without building the tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space, and before the text
_NEW_WORD = re.compile(f"(?<!{MARK}){MARK}")
# Words whose count a task remembers.
_KNOWN_WORDS = 100_000
# A character without a piece scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0


def read_vocabulary(model_path: str) -> tuple[tuple[tuple[str, float], ...], float, bool]:
    """(pieces with their scores, worst score, whether unknown characters become bytes) of a vocabulary file."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    pieces = tuple(
        (model.id_to_piece(i), model.get_score(i))
        for i in ids
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    )
    return pieces, min(map(model.get_score, ids)), any(map(model.is_byte, ids))


class WordCounts(dict):
    """Tokens of each word seen lately; a word is what follows a mark, further marks at its start included."""

    def __init__(self, pieces: tuple[tuple[str, float], ...], worst: float, to_bytes: bool):
        if any(_NEW_WORD.search(piece, 1) for piece, _ in pieces):
            raise ValueError("the vocabulary has pieces that reach over the start of a word")
        self.unknown, self.to_bytes = worst - UNKNOWN_PENALTY, to_bytes
        self.characters = frozenset(piece for piece, _ in pieces if len(piece) == 1)
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        number = self[word] = self.count(MARK + word)
        return number

    def count(self, text: str) -> int:
        """Pieces on the best path through ``text``.

        Every end position keeps the best score and its number of pieces.
        Candidates come by end, the longest first and an unknown character
        last, and only a better score replaces one, so of equal paths the one
        with the longest last piece stays.  Unknown characters in a row are one
        token, or one for each byte.
        """
        found = self.automaton.iter(text)
        if not self.characters.issuperset(text):
            alone = [(i, (1, self.unknown)) for i, letter in enumerate(text) if letter not in self.characters]
            found = sorted([*found, *alone], key=itemgetter(0))
        scores, pieces = [0.0] * (len(text) + 1), [0] * (len(text) + 1)
        end, after_unknown = 0, set()
        for last, (length, score) in found:
            start = last + 1 - length
            total = scores[start] + score
            if last + 1 > end or total > scores[end]:
                end = last + 1
                scores[end], pieces[end] = total, pieces[start] + 1
                after_unknown.discard(end)
                if score == self.unknown:
                    after_unknown.add(end)
                    more = len(text[last].encode("utf-8", "replace")) if self.to_bytes else start not in after_unknown
                    pieces[end] = pieces[start] + more
        return pieces[-1]


@lru_cache(maxsize=1)
def _word_counts(pieces: tuple[tuple[str, float], ...], worst: float, to_bytes: bool) -> WordCounts:
    return WordCounts(pieces, worst, to_bytes)


def text_tokens(text: str, words: WordCounts) -> int:
    """Tokens of a whole text; no piece reaches from one word into the next, so words are counted alone."""
    if not text:
        return 0
    marked = MARK + text.replace(" ", MARK)
    parts = _NEW_WORD.split(marked)[1:] if MARK * 2 in marked else marked[1:].split(MARK)
    return sum([words[word] for word in parts])


def count_tokens(
    docs: DataFrame, model_path: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Number of tokens of each document under the pieces and scores of a vocabulary file.

    ``model_path`` defaults to the 32,000-piece vocabulary in the folder
    TOKENIZER_DIR.  The best segmentation is the one with the highest sum of
    scores, as a unigram tokenizer finds it; ties are settled as there.
    Returns a row per document: its id and ``n_tokens``.  A null or empty text
    has 0 tokens; repeated rows are repeated; an empty table gives no rows.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _word_counts(*vocabulary.value)
        for batch in batches:
            yield pd.Series([text_tokens(text or "", words) for text in batch], dtype="int64")
        words.clear()  # the worker lives on, with other tasks

    return docs.select(id_column, F.pandas_udf(counts, "long")(F.col(text_column)).alias("n_tokens"))
