"""Fill-in-the-middle rearrangement of training texts, by piece tables.

A text is never copied while it is rearranged. It stays in an immutable buffer, the sentinels stand
in a second one, and a document is a list of descriptors of spans in them. A cut splits a descriptor,
an arrangement permutes descriptors, and the inverse permutation restores the text. Digests are
taken span by span.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The marks before prefix, suffix and middle.
SENTINELS = ("<P>", "<S>", "<M>")
#: Order in which prefix (0), suffix (1) and middle (2) appear in the output.
ARRANGEMENTS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}
#: Code points that are encoded at a time for a digest.
BLOCK = 1 << 16


@dataclass(frozen=True)
class PieceTable:
    """Spans ``(buffer, start, end)`` over immutable buffers, in the order of the document."""

    buffers: tuple[str, ...]
    pieces: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, text: str, *more: str) -> PieceTable:
        """A document that is the whole of ``text``; ``more`` buffers are there for other pieces."""
        return cls((text, *more), ((0, 0, len(text)),))

    def cut(self, at: int) -> PieceTable:
        """Split the piece that holds offset ``at``; a piece may become empty."""
        done = 0
        for i, (buffer, start, end) in enumerate(self.pieces):
            if at <= done + end - start:
                middle = start + at - done
                parts = ((buffer, start, middle), (buffer, middle, end))
                return PieceTable(self.buffers, self.pieces[:i] + parts + self.pieces[i + 1 :])
            done += end - start
        raise ValueError("the cut lies behind the end of the document")

    def arrange(self, *pieces: tuple[int, int, int]) -> PieceTable:
        return PieceTable(self.buffers, pieces)

    def text(self) -> str:
        return "".join(self.buffers[b][start:end] for b, start, end in self.pieces)

    def sha256(self) -> str:
        """Digest of the document in UTF-8, without putting it together."""
        digest = hashlib.sha256()
        for b, start, end in self.pieces:
            for at in range(start, end, BLOCK):
                digest.update(self.buffers[b][at : min(at + BLOCK, end)].encode("utf-8", "replace"))
        return digest.hexdigest()


def rearrange(text: str, first: int, second: int, form: str, sentinels: tuple[str, ...] = SENTINELS) -> PieceTable:
    """The document cut after ``first`` and ``second`` code points, in the order of ``form``."""
    cut = PieceTable.of(text, "".join(sentinels)).cut(first).cut(second)
    prefix, middle, suffix = cut.pieces
    parts, marks, at = (prefix, suffix, middle), [], 0
    for mark in sentinels:
        marks.append((1, at, at + len(mark)))
        at += len(mark)
    return cut.arrange(*(piece for i in ARRANGEMENTS[form] for piece in (marks[i], parts[i])))


def restore(output: str, form: str, sentinels: tuple[str, ...] = SENTINELS) -> PieceTable:
    """The document from which an output was made, as pieces of that output."""
    whole = PieceTable.of(output)
    if form not in ARRANGEMENTS:
        return whole
    order, spans, at = ARRANGEMENTS[form], {}, len(sentinels[ARRANGEMENTS[form][0]])
    for i, following in zip(order, (*order[1:], None)):
        end = len(output) if following is None else output.index(sentinels[following], at)
        spans[i] = (0, at, end)
        at = end if following is None else end + len(sentinels[following])
    prefix, suffix, middle = spans[0], spans[1], spans[2]
    return whole.arrange(prefix, middle, suffix)


def _check(sentinels: tuple[str, ...]) -> None:
    """Outputs can be taken apart only if no mark can arise where a mark and text meet."""
    meets = lambda a, b: b in a or any(a.endswith(b[:n]) for n in range(1, len(b)))
    if len(sentinels) != 3 or not all(sentinels):
        raise ValueError("three sentinels are needed, none of them empty")
    if any(meets(a, b) for a in sentinels for b in sentinels if a != b) or len(set(sentinels)) < 3:
        raise ValueError("sentinels must not overlap")
    if any(s.endswith(s[:n]) for s in sentinels for n in range(1, len(s))):
        raise ValueError("a sentinel must not end as it begins")


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    plain_percent: int = 10,
    spm_percent: int = 20,
    seed: str = "1:",
    sentinels: tuple[str, str, str] = SENTINELS,
) -> DataFrame:
    """One row per document: the key, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``, ``output_sha256``.

    ``n`` counts code points. Two cuts anywhere in the text part prefix, middle and suffix. Cuts and
    form follow from a hash of seed and key, so they are the same in every run. ``form`` is "psm" or
    "spm" for rearranged documents and "plain" for those left as they are: ``plain_percent`` of them,
    empty texts, and texts that hold a sentinel already. The lengths are null where it is plain.

    A null text counts as empty and a null key as empty text. Repeated rows stay and come out alike.
    An empty table gives an empty result. Other columns are neither read nor returned.
    """
    _check(sentinels)

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")
    def transform(texts: pd.Series, draws: pd.Series) -> pd.DataFrame:
        rows = []
        for own, draw in zip(texts, draws):
            own = own or ""
            h1, h2, h3, h4 = (int(draw[i : i + 8], 16) for i in range(0, 32, 8))
            if not own or any(s in own for s in sentinels) or h3 % 100 >= 100 - plain_percent:
                rows.append((len(own), "plain", None, None, own, PieceTable.of(own).sha256()))
                continue
            first, second = sorted((h1 % (len(own) + 1), h2 % (len(own) + 1)))
            form = "spm" if h4 % 100 < spm_percent else "psm"
            table = rearrange(own, first, second, form, sentinels)
            rows.append((len(own), form, first, second - first, table.text(), table.sha256()))
        out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    draw = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return docs.select(F.col(key), transform(F.col(text), draw).alias("made")).select(key, "made.*")


def restore_texts(
    outputs: DataFrame, output: str = "output", form: str = "form", sentinels: tuple[str, str, str] = SENTINELS
) -> DataFrame:
    """``outputs`` with ``restored``, the exact text each was made from, and ``restored_sha256``.

    Only output and form are read. A null output is taken as empty and plain.
    """
    _check(sentinels)

    @F.pandas_udf("restored string, restored_sha256 string")
    def back(texts: pd.Series, forms: pd.Series) -> pd.DataFrame:
        tables = [restore(t or "", f if t else "plain", sentinels) for t, f in zip(texts, forms)]
        return pd.DataFrame({"restored": [t.text() for t in tables], "restored_sha256": [t.sha256() for t in tables]})

    return outputs.select("*", back(F.col(output), F.col(form)).alias("_back")).select(*outputs.columns, "_back.*")
