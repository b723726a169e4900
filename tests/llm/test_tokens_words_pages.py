"""Token alignment, spelling variants and page texts, against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadlens.llm import page_text, spelling_variants, token_alignment

DOCUMENTS = "doc_id bigint, text string, id string, place int, n int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], DOCUMENTS)


# Token alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(texts, byte_level, pieces):
    """Per text ``n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``, by comparing all byte ranges."""
    one = Tokenizer.from_file(byte_level)
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=pieces)
    value, names = token_alignment.byte_values(), {i: t for t, i in one.get_vocab().items()}
    found, counts = [], Counter()
    for text in texts:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        spelled = [bytes(value[c] for c in names[i]) for i in a], [
            bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
            found.append(None)
            continue
        ends = [list(accumulate(map(len, s))) for s in spelled]
        starts = [[0, *e[:-1]] for e in ends]
        links = [
            (a[i], b[j])
            for i in range(len(a))
            for j in range(len(b))
            if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]
        ]
        groups, from_a, from_b = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            to_a, to_b = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[from_a:to_a])) + "|" + ",".join(map(str, b[from_b:to_b])))
            from_a, from_b = to_a, to_b
        counts.update(set(links))
        found.append((len(a), len(b), groups, links))
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return [
        (0, 0, 0, 0, 0, 0, "")
        if f is None
        else (
            f[0], f[1], len(f[2]), len(f[3]),
            sum(counts[p] == highest[p[0]] for p in f[3]), sum(counts[p] for p in f[3]),
            hashlib.sha256(";".join(f[2]).encode()).hexdigest(),
        )
        for f in found
    ], counts


def test_alignment_equals_comparing_all_byte_ranges(spark, tokenizers, monkeypatch):
    rng = random.Random(3)
    alphabet = ["the", " ", " ", "\n", "  ", "ing", "é", "日本", "🙂", "<s>", "<|endoftext|>", "\t", " ", "12", "'s", "\x1c", "▁"]
    texts = [None, "", " ", "   ", "\n", "a", " a", "a ", "a \n b", "x" * 3000, "日本語" * 300, "same words", "same words"]
    texts += ["".join(rng.choice(alphabet[: rng.choice((12, 17))]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    expected, counts = plain_alignment(texts, *tokenizers)
    found = token_alignment.align_tokenizers(documents(spark, texts).repartition(5), *tokenizers)
    rows = {r["id"]: tuple(r)[1:] for r in found.documents.collect()}
    assert rows == dict(enumerate(expected))
    assert {(r["a"], r["b"]): r["documents"] for r in found.pairs.collect()} == dict(counts)


def test_bitmaps_of_frequent_pairs_and_repeated_links(spark, tokenizers):
    texts = ["the " * (i % 9 + 1) + f"x{i}" for i in range(400)]
    expected, _ = plain_alignment(texts, *tokenizers)
    found = token_alignment.align_tokenizers(documents(spark, texts).coalesce(1), *tokenizers)
    assert {r["id"]: tuple(r)[1:] for r in found.documents.collect()} == dict(enumerate(expected))
    links = found.pairs.agg(F.sum("links")).first()[0]
    assert links == sum(e[3] for e in expected)


def test_alignment_of_an_empty_table(spark, tokenizers):
    found = token_alignment.align_tokenizers(documents(spark, ["a"]).limit(0), *tokenizers)
    assert found.documents.count() == 0 and found.pairs.count() == 0


# Spelling variants


def test_one_edit_apart():
    near = spelling_variants.one_edit_apart
    assert near("letter", "lettter") and near("letter", "leter") and near("letter", "better") and near("", "a")
    assert not near("letter", "letter") and not near("letter", "lettre") and not near("letter", "let")


def plain_variants(counts, least_length=6, least_count=5, ratio=5):
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [x for x in words if spelling_variants.one_edit_apart(w, x)] for w in words}
    form = {}
    for w, others in near.items():
        if others and words[best := min(others, key=lambda x: (-words[x], x))] >= ratio * words[w]:
            form[w] = best
    rows = {}
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows[w] = (form.get(w), root, n, len(near[w]), words.get(form.get(w)))
    return rows


@pytest.mark.parametrize("part_words", [20_000, 40])
def test_variants_equal_comparing_all_words(spark, part_words, monkeypatch):
    monkeypatch.setattr(spelling_variants.near_pairs, "__defaults__", (part_words,))
    rng = random.Random(5)
    counts = Counter()
    for _ in range(40):
        word = "".join(rng.choice("abcdeé") for _ in range(rng.randint(5, 9)))
        n = rng.choice((6, 30, 150, 800))
        for _ in range(8):
            counts[word] += n
            at, letter = rng.randrange(len(word)), rng.choice("abcdeé")
            word = rng.choice((word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]))
            n = max(1, n // rng.choice((1, 5, 6)))
    rows = [(w, n) for w, n in counts.items()] + [(None, 9)]
    words = spark.createDataFrame(rows, "word string, n int").select("word", F.explode(F.sequence(F.lit(1), "n")).alias("id"))
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling_variants.group_variants(words).collect()}
    expected = plain_variants(counts)
    assert found == expected
    assert any(form and form != root for form, root, *_ in expected.values())


def test_words_of_texts(spark):
    docs = documents(spark, [None, "", "Straße STRASSE_Ünlike x1letter", "a" * 5 + " " + "b" * 50_000])
    words = [r["word"] for r in spelling_variants.words_of(docs).orderBy("id").collect()]
    assert sorted(words) == sorted(["straße", "strasse", "Ünlike", "letter", "b" * 50_000])
    assert spelling_variants.group_variants(spelling_variants.words_of(docs.limit(0))).count() == 0


# Page texts. The pages are made up for these tests.

PAGES = "page_id bigint, url string, html string, host string, wrapper string"


def texts_of(spark, pages):
    rows = [(i, url, body, "x", "y") for i, (url, body) in enumerate(pages)]
    return {r["id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, PAGES)).collect()}


def sentence(rng, words):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(words))


def test_article_without_names_is_found_by_the_wrapper(spark):
    """Plain divs only: the menu, the box of links, the notice and the comments have to go."""
    rng = random.Random(7)
    pages, expected = [], {}
    for i in range(30):
        blocks, body = [sentence(rng, 3)], ""
        for _ in range(rng.randint(2, 6)):
            blocks.append(sentence(rng, 20) + " & more")
            body += f"<p>{blocks[-1].replace('&', '&amp;')}"
            if rng.random() < 0.4:
                blocks += [sentence(rng, 2), sentence(rng, 4), sentence(rng, 4)]
                body += f"<h2>{blocks[-3]}</h2><ul><li>{blocks[-2]}<li> {blocks[-1]}\n</ul>"
        links = "".join(f"<li><a href=/{k}>{sentence(rng, 4)}</a></li>" for k in range(rng.randint(2, 7)))
        pages.append((
            f"http://Plain.example/{i}",
            f"<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><div><a href=/>Home</a></div>"
            f"<div><div class=x1><h1>{blocks[0]}</h1>{body}<p class=x9>Please accept our terms</p></div>"
            f"<div class=x2><h3>Popular</h3><ul>{links}</ul></div></div><div class='comments'><p>{sentence(rng, 12)}</p></div>"
            "<form><p>Search</p></form><div>&copy; us</div></body></html>",
        ))
        expected[i] = "\n".join(blocks)
    assert texts_of(spark, pages) == expected


def test_named_parts_are_left_out(spark):
    page = (
        "<body class='has-sidebar'><header><p>Site</p></header><main><article class='post with-comments'>"
        "<header><h1>Title &lt;1&gt;</h1></header><p>One<p>Two<br>lines <b>of\n text</b><aside>See also</aside>"
        "<div class='advert'>Buy</div><blockquote><p>Said</p></blockquote><section class='comments'>"
        "<article class='comment'><p>I think</p></article></section></article></main><footer>End</footer>"
    )
    text = "Title <1>\nOne\nTwo lines of text\nSaid"
    pages = [("http://a.example/1", page), ("http://a.example/1", page), (None, page), ("no host", None), ("http://b.example", "")]
    assert texts_of(spark, pages) == {0: text, 1: text, 2: text, 3: "", 4: ""}


def test_odd_markup(spark):
    odd = ["just text", "<p>a</p", "<", "a < b & c &amp", "<p>x<!-- c", "</div></p>y", "<ul><li>" * 60 + "deep", "<p>" + "long " * 50_000]
    found = texts_of(spark, [(f"http://h{i}.example/", h) for i, h in enumerate(odd)])
    assert [found[i] for i in range(len(odd))] == ["just text", "a", "<", "a < b & c &", "x", "y", "deep", ("long " * 50_000).strip()]
    assert page_text.extract_text(spark.createDataFrame([], PAGES)).count() == 0


def test_streams_of_a_host_are_aligned_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(page_text, "ALIGNED_AT_ONCE", 3)
    rng = random.Random(9)
    pages, expected = [], {}
    for i in range(40):
        tags = [rng.choice(("p", "h2", "pre", "blockquote")) for _ in range(4)]
        lines = [sentence(rng, 5) for _ in tags]
        menu = "".join(f"<div class=m{rng.choice('abc')}><a href=/>x</a></div>" for _ in range(3))
        pages.append(("http://one.example/", menu + "<article>" + "".join(f"<{t}>{x}</{t}>" for t, x in zip(tags, lines)) + "</article>"))
        expected[i] = "\n".join(lines)
    assert texts_of(spark, pages) == expected
