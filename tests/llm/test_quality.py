"""Quality statistics against plain Python, and the boilerplate rule on built documents."""

import random
import re

from vulnlens.llm import quality


def statistics(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    seen = {}
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i: i + 8]), []).append(i)
    repeated = {j for places in seen.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_plain_python(documents):
    rng = random.Random(2)
    texts = [None, "", " \n ", "a", "a b c d e f g h", "  é<>\x0b#\r\n\n#\n#", " ".join("abcdefgh") * 2 + " " + " ".join("abcdefgh")]
    texts += [" ".join(["x"] * n) for n in (7, 8, 9, 10, 30)]
    texts += ["".join(rng.choice(["ab", "c", "é$"]) + rng.choice("  \n\t") for _ in range(rng.randrange(5, 400))) for _ in range(60)]
    rows = quality.judge_quality(documents(texts)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: statistics(t) for i, t in enumerate(texts)}
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in rows)


def test_only_documents_of_boilerplate_are_rejected(documents):
    """Menus shared by different pages are boilerplate; a text with a hundred edited copies is not."""
    rng = random.Random(4)

    def sentence(n=12):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    menu = [sentence() for _ in range(3)]
    pages = ["\n".join([*menu, sentence(30)]) for _ in range(40)]
    copied = [sentence() for _ in range(8)]
    copies = ["\n".join([*copied[:i % 8], sentence(), *copied[i % 8 + 1:]]) for i in range(100)]
    texts = [*pages, *copies, "\n".join(menu)]
    rows = {r.doc_id: r for r in quality.judge_quality(documents(texts, dict.fromkeys(range(len(texts)), "host"))).collect()}
    assert [i for i, r in rows.items() if not r.kept] == [140] and not rows[140].base_failed
    assert {rows[i].boilerplate_words for i in range(40)} == {36}
    kept = quality.keep_good_documents(documents(texts, dict.fromkeys(range(len(texts)), "host"))).collect()
    assert {r.doc_id: r.text for r in kept} == {i: t.split("\n")[-1] if i < 40 else t for i, t in enumerate(texts[:140])}


def test_a_notice_longer_than_every_other_line_is_boilerplate(documents):
    """So is the menu beside it; a page without text of its own is rejected, and edited copies stay whole."""
    rng = random.Random(5)

    def sentence(n=10):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    notice, menu = sentence(60), sentence(5)
    own = [[sentence() for _ in range(1 + i % 3)] for i in range(60)]
    copied = [sentence(), sentence(40), *[sentence() for _ in range(8)]]
    copies = ["\n".join([sentence(), *copied[1:]]) for _ in range(20)]
    texts = [*("\n".join([menu, *lines, notice]) for lines in own), *copies, f"{menu}\n{notice}\nThe end"]
    docs = documents(texts, dict.fromkeys(range(len(texts)), "host"))
    kept = {r.doc_id: r.text for r in quality.keep_good_documents(docs).collect()}
    assert kept == {i: "\n".join(own[i]) if i < 60 else texts[i] for i in range(80)}


def test_pages_that_open_alike_have_the_same_boilerplate_as_others(documents):
    rng = random.Random(6)

    def sentence(n=12):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    menu = [sentence(6) for _ in range(3)]
    pages = ["\n".join([*menu, f"The agency reported today that {sentence(30)}", sentence()]) for _ in range(200)]
    rows = quality.judge_quality(documents(pages, dict.fromkeys(range(200), "host"))).collect()
    assert {(r.boilerplate_words, r.kept) for r in rows} == {(18, True)}


def test_kept_documents_keep_their_columns(documents):
    docs = documents([None, "", " ".join(f"w{i}" for i in range(30))]).selectExpr("*", "1 AS n_words", "2 AS kept", "3 AS boilerplate_lines")
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [2]
    assert quality.keep_good_documents(docs.limit(0)).count() == 0
