"""Functions that work on one text or one list, against plain computations."""

import os
import random

import numpy as np
import pytest

from feedlens.llm import anchors, bpe, decontaminate, html_text, jaccard_join, repeated_text
from feedlens.llm.suffix_array import suffix_array


def test_suffix_array_equals_sorted_suffixes():
    rng = random.Random(4)
    for _ in range(3000):
        text = [rng.randint(0, rng.choice([0, 1, 3])) for _ in range(rng.randint(0, 16))]
        assert suffix_array(np.array(text, int)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_exact_links_equal_jaccard():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[: 60 - k], rng.integers(0, 2**63, k, dtype=np.uint64)])) for k in range(12)]
    linked = jaccard_join.exact_links(sets)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            same = len(np.intersect1d(a, b))
            assert linked[i, j] == (i != j and same / (len(a) + len(b) - same) >= 0.8)


def test_bpe_round_trip_and_ranks():
    coder = bpe.load_bpe(bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    plain = bpe.load_encoding(bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    for text in ["", " ", "it's 12  apples\n\n", "žluťoučký 🐎 kůň", "a" * 5000, "<|endoftext|>", "\x00\t\r\n x", "日本語" * 40]:
        ids = coder.encode(text)
        assert ids.tolist() == plain.encode_ordinary(text) and coder.table.decode(ids) == text
        assert len(coder.offsets(text)) == len(ids)


def test_bpe_cuts_agree_with_the_split_pattern(monkeypatch):
    # Made-up texts of white space, separators, letters, marks and digits; small steps cut them often.
    path = bpe.vocabulary_path("byte_bpe_50k.json")
    coder, plain = bpe.ByteBpe(path), bpe.load_encoding(bpe.vocabulary_path("byte_bpe_50k.tiktoken"))
    monkeypatch.setattr(bpe, "STEP", 7)
    monkeypatch.setattr(bpe, "REMEMBERED", 500)
    rng = random.Random(8)
    for _ in range(3000):
        text = "".join(rng.choices(" \n\t\x1c\x85\xa0\u3000a's\u00e9\u0301\u00b21.!_", k=rng.randint(0, 40)))
        assert coder.encode(text).tolist() == plain.encode_ordinary(text), repr(text)


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<nav><a href='/'>Home</a></nav>", ""),
        ("<article><h1>T &amp; U</h1><p>One,\n two<br>three<p>Four</article><footer>F</footer>", "T & U\nOne, two three\nFour"),
        ("<header>Site</header><div class='sidebar'>S</div><main><p>Body text.</p><form>f</form></main>", "Body text."),
        (
            "<body><nav><a href='/'>Home</a></nav><section><h2>One</h2><p>A first section, with enough text.</p></section>"
            "<section><p>A second section, longer, with more commas, and more text in it.</p></section><div><p>Short.</p></div>"
            "<ul><li><a href='/a'>More</a></li><li><a href='/b'>Pages</a></li></ul><footer>F</footer></body>",
            "One\nA first section, with enough text.\nA second section, longer, with more commas, and more text in it.\nShort.",
        ),
        *[(f"<body><div class='{name}'><p>The text of the page, in full.</p></div></body>", "The text of the page, in full.") for name in
          ("content no-sidebar", "has-banner", "entry comments-open", "related-work", "share-price", "notice-period")],
        *[(f"<body><div><p>The text of the page, in full.</p></div><div class='{name}'><p>Other words, many of them.</p></div></body>",
           "The text of the page, in full.") for name in ("sidebar", "site-footer", "ad-3", "Cookie_Notice", "comment-list", "wide ad")],
        ("<article><p>Text.</p><div id='comments'><p>A long comment, with commas, on it.</p></div></article>", "Text."),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_window_set_finds_short_and_long_items():
    known = decontaminate.WindowSet([("a b c", "1"), ("x", "2"), ("a b c", "3")])
    assert known.scan([b"z", b"a", b"b", b"c", b"x"]) == ([(1, 5)], {"1", "2", "3"})
    assert known.scan([]) == ([], set())


def test_spans_merge():
    places = [{"at": 100, "family": -1, "reaches": 0}, {"at": 500, "family": 0, "reaches": 1}]
    assert repeated_text.repeated_spans(2000, places) == [(36, 900)]
    assert os.environ["TOKENIZER_DIR"]


def test_anchors_reach_the_end_of_long_texts():
    data = np.random.default_rng(5).integers(0, 256, anchors.PIECE + anchors.LENGTH, np.uint8).tobytes()
    for size in (anchors.PIECE + anchors.ANCHOR, len(data) - 1, len(data)):
        places = np.concatenate([[-1], *[part[0] for part in anchors.anchors(data[:size])], [size - anchors.ANCHOR + 1]])
        assert np.diff(places).max() <= anchors.SIDE + 1
