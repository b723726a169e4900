"""License notices, found by conditional compression.

A block of text that repeats a known notice takes few bytes once the notice
is at hand. Each candidate block is compressed with every template as a raw
Zstandard dictionary, and the templates are ranked by the bytes they save.
The best one counts that the exact differences in wording confirm. Few words
may differ, and none that tells licenses apart, such as names and versions.

Candidates are the words around a term of licensing, across line breaks, in
texts of any length. License texts of several sentences are sought first,
one-line notices and tags in what they leave, and at last lines that are
nothing but the name of a license. Null and empty texts and texts without
such a term give no row. Repeated rows are reported alike; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.license_texts import LINES, NOTICES, TEXTS

TEMPLATES = NOTICES + TEXTS
TERMS = r"(?i)licen[cs]|public\W+domain|\bCC\W+BY\b|\b[AL]?GPL"
#: Terms in each of the longer templates.
TEXT_TERMS = r"(?i)permission|permitted|redistribut"
#: Templates of more words are sought around TEXT_TERMS.
NOTICE_WORDS = 40
#: Words that may differ: a share of the template's, but always a few.
MOST_DIFFERENCES = 0.15
FEW = 3
#: In a template of one sentence only these words may differ.
SENTENCE_WORDS = 20
FILLERS = frozenset(
    "this work is are licensed released distributed published available provided made the a an terms conditions and of "
    "version v international project software program code".split()
)
#: In longer ones these and versions may not.
TELLING = frozenset("affero lesser gnu general mozilla apache endorse promote advertising appear substantial".split())

_WORD = re.compile(r"[^\W_]+(?:[-.][^\W_]+)*")


def _compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    raw = dictionary and zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=raw or None, write_content_size=False)


def _plain(word: str) -> str:
    """One form for "v2.0", "2.0" and "2", and for "licence" and "license"."""
    return re.sub(r"^v?(\d+)(?:\.0)?$", r"\1", word.lower().replace("licenc", "licens"))


def fewest_differences(wanted: list[str], words: list[str]) -> list[int]:
    """For each word, the edit distance from ``wanted`` to the nearest run of words that ends there.

    The columns of the distance table are kept as bits (Myers 1999).
    """
    full, top = (1 << len(wanted)) - 1, 1 << (len(wanted) - 1)
    places: dict[str, int] = {}
    for i, word in enumerate(wanted):
        places[word] = places.get(word, 0) | 1 << i
    up, down, distance, found = full, 0, len(wanted), []
    for word in words:
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | (full & ~(across | up)), up & across
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        same |= down
        up, down = less | (full & ~(same | more)), more & same
        found.append(distance)
    return found


def places(wanted: list[str], words: list[str], at: int, most: int) -> Iterator[tuple[int, int]]:
    """Runs of words over number ``at`` that differ from ``wanted`` least, in ``most`` words at most."""
    ends = [most + 1, *fewest_differences(wanted, words), most + 1]
    for end in range(at + 1, len(words) + 1):
        if ends[end] <= most and ends[end - 1] > ends[end] <= ends[end + 1]:
            back = fewest_differences(wanted[::-1], words[max(0, end - len(wanted) - most) : end][::-1])
            for size in range(len(back), 0, -1):
                if back[size - 1] == ends[end] and end - size <= at:
                    yield end - size, end


def wording_differences(wanted: list[str], words: list[str]) -> tuple[list[str], list[str]]:
    """Words of the template that are missing, and words added to it."""
    missing, added = [], []
    for kind, a, b, c, d in SequenceMatcher(None, wanted, words, autojunk=False).get_opcodes():
        if kind != "equal":
            missing += wanted[a:b]
            added += words[c:d]
    return missing, added


def same_license(wanted: list[str], differing: list[str]) -> bool:
    """Whether a notice with these differences is still that of the template's license."""
    if len(wanted) <= SENTENCE_WORDS:
        return FILLERS.issuperset(differing)
    # Texts without a version may number their clauses.
    number = r"\d" if any(re.search(r"\d", w) for w in wanted) else r"\d."
    return not any(w in TELLING or re.search(number, w) for w in differing)


def _is_short_line(text: str, at: int) -> bool:
    """Whether the line around a place could be a mere name."""
    return text.find("\n", at, at + 100) >= 0 or len(text) - at < 100


def _fills_line(text: str, start: int, end: int) -> bool:
    before, after = text[max(0, start - 20) : start], text[end : end + 20]
    return not re.search(r"\w", before.rpartition("\n")[2]) and not re.search(r"\w", after.partition("\n")[0])


class _Group:
    """Templates that are sought around the same terms."""

    def __init__(self, templates: list[tuple[str, list[str], str]], terms: str, fills_line: bool = False):
        self.fills_line = fills_line
        self.terms = re.compile(terms)
        self.templates = [(name, wanted, _compressor(text.encode())) for name, wanted, text in templates]
        #: Words of a block on either side of a term: the longest notice and what may be added.
        self.reach = max((len(w) + max(FEW, int(MOST_DIFFERENCES * len(w))) for _, w, _ in self.templates), default=0)


class LicenseScanner:
    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, lines: tuple[tuple[str, str], ...] = LINES):
        self.plain = _compressor(None)
        known, names = (
            [(name, [_plain(w) for w in _WORD.findall(text)], text) for name, text in found] for found in (templates, lines)
        )
        self.groups = (
            _Group([t for t in known if len(t[1]) > NOTICE_WORDS], TEXT_TERMS),
            _Group([t for t in known if len(t[1]) <= NOTICE_WORDS], TERMS),
            _Group(names, TERMS, fills_line=True),
        )

    def scan(self, text: str) -> Iterator[tuple]:
        """``start, end, license, saved_bytes, missing, added`` of each confirmed notice."""
        spans = [m.span() for m in _WORD.finditer(text)]
        starts = [a for a, _ in spans]
        left = [(0, len(spans))]
        for group in self.groups:
            terms = sorted({bisect_right(starts, m.start()) - 1 for m in group.terms.finditer(text)})
            rest = []
            for low, high in left:
                for at in terms[bisect_right(terms, low - 1) : bisect_right(terms, high - 1)]:
                    if at < low or group.fills_line and not _is_short_line(text, starts[at]):
                        continue
                    first = max(low, at - group.reach)
                    notice = self._notice(text, spans[first : min(high, at + group.reach + 1)], at - first, group)
                    if notice:
                        a, b, *found = notice
                        if group.fills_line and not _fills_line(text, spans[first + a][0], spans[first + b - 1][1]):
                            continue
                        yield spans[first + a][0], spans[first + b - 1][1], *found
                        rest.append((low, first + a))
                        low = first + b
                rest.append((low, high))
            left = rest

    def _notice(self, text: str, spans: list[tuple[int, int]], at: int, group: _Group) -> tuple | None:
        """The notice over word number ``at`` of a block: first word, end, license, saved bytes, differences."""
        raw = text[spans[0][0] : spans[-1][1]].encode()
        words = [_plain(text[a:b]) for a, b in spans]
        size = len(self.plain.compress(raw))
        confirmed = []
        for name, wanted, compressor in group.templates:
            packed = len(compressor.compress(raw))
            if packed >= size:
                continue
            for a, b in places(wanted, words, at, max(FEW, int(MOST_DIFFERENCES * len(wanted)))):
                missing, added = wording_differences(wanted, words[a:b])
                if same_license(wanted, missing + added):
                    confirmed.append((packed, len(missing) + len(added), a, b, name, size - packed, missing, added))
                    break
        if not confirmed:
            return None
        # Exact wordings come first. Templates that save equally much are told apart by their wording.
        confirmed = [c for c in confirmed if not c[1]] or confirmed
        best = min(confirmed)[0]
        return min((c for c in confirmed if c[0] <= best + 2), key=lambda c: c[1:5])[2:]


def scan_licenses(
    docs: DataFrame,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per notice: ``id, start, end, license, saved_bytes, missing, added``.

    Each template needs a term of licensing, those of over 40 words one of ``TEXT_TERMS``.
    ``start`` and ``end`` are character positions in the text.
    """
    text = F.col(text_column).cast("string")
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text")).where(F.rlike("text", F.lit(f"{TERMS}|{TEXT_TERMS}")))

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.string())]
    names = ["id", "start", "end", "license", "saved_bytes", "missing", "added"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates)
        for batch in batches:
            owners, found = [], []
            for row, text in enumerate(batch.column(1)):
                for notice in scanner.scan(text.as_py()):
                    owners.append(row)
                    found.append(notice)
            columns = zip(*found) if found else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                names=names,
            )

    return rows.mapInArrow(
        run,
        f"id {rows.schema['id'].dataType.simpleString()}, start bigint, end bigint, license string, "
        "saved_bytes bigint, missing array<string>, added array<string>",
    )
