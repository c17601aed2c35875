"""Language identification with unigram models over a fixed subword vocabulary.

Each language has a probability for every piece of a public vocabulary. The
probability of a word is the sum over all ways to segment it into pieces, computed
by a forward pass, and a text's likelihood is the product over its words. Piece
probabilities are learned from labelled texts by expectation maximisation.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import read_table

UNKNOWN = "und"
MAX_TRAINING_ROWS = 4000
ROUNDS = 3
SMOOTHING = 0.1
#: Longer words are scored in runs of this many letters.
WORD_LETTERS = 24
PIECE_LETTERS = 10
CACHED_WORDS = 300_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = re.compile(r"[^\W\d_]+")


def read_pieces(model_file: str) -> list[str]:
    """Pieces of letters of a sentencepiece vocabulary, case folded; a leading blank marks the start of a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).replace("▁", " ").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if 0 < len(p) <= PIECE_LETTERS and p.strip() and (p[0] == " " or p[0].isalpha()) and (len(p) == 1 or p[1:].isalpha()))


class PieceTable:
    """Finds the pieces in many words at once by hashes of their substrings."""

    def __init__(self, pieces: list[str]):
        codes = [self.hashes(np.array([[ord(c) for c in p]], np.uint64), len(p))[0, 0] for p in pieces]
        order = np.argsort(np.array(codes, np.uint64))
        self.keys, self.ids = np.array(codes, np.uint64)[order], order

    @staticmethod
    def hashes(letters: np.ndarray, size: int) -> np.ndarray:
        """Hash of every run of ``size`` letters in each row."""
        n = letters.shape[1] - size + 1
        out = np.full((len(letters), n), size, np.uint64)
        for k in range(size):
            out = (out ^ letters[:, k : k + n]) * _FACTOR
            out ^= out >> np.uint64(32)
        return out

    def find(self, letters: np.ndarray) -> list[np.ndarray]:
        """For each size from 1 on, the piece id at every start position of every row, or -1."""
        found = []
        for size in range(1, min(PIECE_LETTERS, letters.shape[1]) + 1):
            h = self.hashes(letters, size)
            at = np.minimum(np.searchsorted(self.keys, h), len(self.keys) - 1)
            found.append(np.where(self.keys[at] == h, self.ids[at], -1))
        return found


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of words of equal length: their indexes and their letters, with the leading blank."""
    length = np.array([len(w) for w in words])
    for n in np.unique(length):
        at = np.flatnonzero(length == n)
        yield at, np.array([" " + words[i] for i in at], f"<U{n + 1}").view(np.uint32).reshape(len(at), n + 1).astype(np.uint64)


def forward(found: list[np.ndarray], chance: np.ndarray, unseen: float) -> np.ndarray:
    """Probability of every prefix, summed over segmentations: position x word x language.

    ``chance`` is piece x language; a letter without a piece has probability ``unseen``.
    """
    words, n = found[0].shape
    alpha = np.zeros((n + 1, words, chance.shape[1]))
    alpha[0] = 1.0
    for end in range(1, n + 1):
        for size in range(1, min(end, len(found)) + 1):
            ids = found[size - 1][:, end - size]
            p = chance[ids]
            p[ids < 0] = unseen if size == 1 else 0.0
            alpha[end] += alpha[end - size] * p
    return alpha


class WordScores(dict):
    """Log-probability of words in every language, computed for many words at once and kept for later texts."""

    def __init__(self, pieces: list[str], chance: np.ndarray, unseen: float):
        super().__init__()
        self.table, self.chance, self.unseen = PieceTable(pieces), chance, unseen
        self.rows = np.zeros((0, chance.shape[1]))

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        if not new:
            return
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
            self.rows, new = self.rows[:0], list(words)
        rows = np.empty((len(new), self.chance.shape[1]))
        for at, letters in _by_length(new):
            for k in range(0, len(at), 20_000):
                rows[at[k : k + 20_000]] = np.log(forward(self.table.find(letters[k : k + 20_000]), self.chance, self.unseen)[-1])
        self.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        self.rows = np.concatenate([self.rows, rows])


def words_of(text: str | None) -> list[str]:
    """Runs of letters, case folded, the longest cut into runs of ``WORD_LETTERS``."""
    found = _LETTERS.findall((text or "").lower())
    # The pattern also takes in numbers such as ½ and ①, which are no letters.
    found = [w for run in found for w in ([run] if run.isalpha() else "".join(c if c.isalpha() else " " for c in run).split())]
    if found and max(map(len, found)) > WORD_LETTERS:
        found = [w[i : i + WORD_LETTERS] for w in found for i in range(0, len(w), WORD_LETTERS)]
    return found


def _expected_counts(pieces: list[str], chance: np.ndarray, unseen: float, languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Expected uses of every piece per language, over all segmentations of the words in a task."""
        table = PieceTable(pieces)
        total = np.zeros_like(chance)
        for batch in batches:
            seen = Counter()
            for text, lang in zip(batch.column(0), batch.column(1)):
                seen.update((w, lang.as_py()) for w in words_of(text.as_py()))
            for k, name in enumerate(languages):
                words = [(w, n) for (w, lang), n in seen.items() if lang == name]
                for at, letters in _by_length([w for w, _ in words]):
                    found, weight = table.find(letters), np.array([words[i][1] for i in at], float)
                    n, own = letters.shape[1], chance[:, k : k + 1]
                    ahead = forward(found, own, unseen)[:, :, 0]
                    back = forward([f[:, ::-1] for f in found], own, unseen)[:, :, 0]
                    for size, ids in enumerate(found, 1):
                        for start in range(n - size + 1):
                            i = ids[:, start]
                            uses = weight * ahead[start] * own[i, 0] * back[n - start - size] / ahead[n]
                            np.add.at(total[:, k], i[i >= 0], uses[i >= 0])
        piece, lang = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(total[piece, lang])], names=["piece", "lang", "uses"])

    return run


class LanguageModel:
    """Piece probabilities of every language."""

    def __init__(self, languages: list[str], pieces: list[str], chance: np.ndarray, unseen: float):
        self.languages, self.pieces, self.chance, self.unseen = languages, pieces, chance, unseen


def fit_languages(documents: DataFrame, pieces: list[str], max_rows: int = MAX_TRAINING_ROWS, rounds: int = ROUNDS) -> LanguageModel:
    """Learn from at most ``max_rows`` documents per language, chosen by a hash of their id.

    ``documents`` has ``doc_id``, ``text`` and ``lang``; rows without text or language are skipped.
    Only expected counts, one per piece and language at most, reach the driver.
    """
    known = documents.filter("text is not null and lang is not null")
    # Thin out by hash first: the expected number of rows left is bounded, whatever the size of the table.
    sizes = known.groupBy("lang").count().collect()
    languages = sorted(r["lang"] for r in sizes)
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces), 0)), 1e-9)
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, max_rows / r["count"]))])
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20)).select("text", "lang").cache()
    chance = np.full((len(pieces), len(languages)), 1.0 / len(pieces))
    unseen = 0.1 / len(pieces)
    for _ in range(rounds):
        counts = sample.mapInArrow(_expected_counts(pieces, chance, unseen, languages), "piece long, lang long, uses double")
        total = np.full(chance.shape, SMOOTHING)
        for piece, lang, uses in counts.groupBy("piece", "lang").agg(F.sum("uses")).collect():
            total[piece, lang] += uses
        chance = total / total.sum(0)
    sample.unpersist()
    return LanguageModel(languages, pieces, chance, unseen)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score``: the likeliest language and its probability, all languages being equally likely before.

    Texts that are NULL or have no letter get ``und`` and score 0, as do all if no language was learned.
    """
    kept = documents.sparkSession.sparkContext.broadcast((model.pieces, model.chance, model.unseen))
    languages = model.languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(*kept.value)
        for batch in batches:
            names: list[str] = []
            chances: list[float] = []
            for k in range(0, batch.num_rows, 500):
                texts = [words_of(t.as_py()) for t in batch.column(1).slice(k, 500)]
                if languages:
                    scores.learn(set().union(*texts))
                for words in texts:
                    if not words or not languages:
                        names.append(UNKNOWN)
                        chances.append(0.0)
                        continue
                    total = scores.rows[np.fromiter(map(scores.__getitem__, words), np.int64, len(words))].sum(0)
                    p = np.exp(total - total.max())
                    names.append(languages[int(p.argmax())])
                    chances.append(float(p.max() / p.sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(chances, pa.float64())], names=["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def text_language_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones.

    Held-out documents are those whose ``crc32`` of the id, written as text, leaves 2 when divided by 4.
    The vocabulary is ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    """
    documents = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = fit_languages(documents.filter(~held_out), pieces)
    return identify_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
