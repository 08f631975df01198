"""Text operators against brute force, round trips and odd rows.  All texts, turns and credentials are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from firecube.llm.chat_template import TEMPLATE, TemplateError, compile_template, escape, format_conversations, read_turns, unescape
from firecube.llm.components import connected_components
from firecube.llm.fingerprints import build_lexicon, fingerprint, likeness
from firecube.llm.mixing import draw_mixture, mix_sources, plan_mixture, split_quotas
from firecube.llm.near_duplicates import band_table, document_frequency, drop_near_duplicates, near_duplicate_classes
from firecube.llm.page_text import BREAK, extract_text, split_page
from firecube.llm.piece_lattice import BYTES_SCORE, decode_ids, encode_rows, encode_texts, encode_words, piece_tree
from firecube.llm.quality_model import score_documents
from firecube.llm.quality_rules import BASE, drop_low_quality, score_rules
from firecube.llm.secrets import mask_live_secrets, scan_secrets
from firecube.llm.warc import read_archives, resolve_revisits, write_archives

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int = 120) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(["the", "of", "and", "to"]) if i % 4 == 0 else f"w{rnd.randrange(10**6)}" for i in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None, "x") for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs in every column, empty and blank texts, a long text and repeated rows; ``key`` clashes with helper names."""
    rows = [(1, None, None), (2, "", "a"), (3, " \n\t", "a"), (None, prose(1), "b"), (5, prose(2, 20_000), None),
            (6, prose(3), "b"), (6, prose(3), "b"), (7, "é▁ 🎉\n\n  x", "")]
    return table(spark, rows)


def test_metrics_equal_brute_force(spark):
    rnd = random.Random(4)
    texts = ["", " a", "a b a b a b", "x\nx\n\n\nx \ny", *(" ".join(rnd.choice("ab#c") for _ in range(n)) for n in range(1, 40))]
    rows = score_rules(table(spark, [(i, t, "s") for i, t in enumerate(texts)])).select("text", "_metrics").collect()
    for text, m in rows:
        words, seen = WORD.findall(text), {}
        for i in range(len(words) - 2):
            seen.setdefault(tuple(words[i:i + 3]), []).append(i)
        covered = {i + k for v in seen.values() if len(v) > 1 for i in v for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (m.n_words, m.n_repeat_words, m.lines.dup) == (len(words), len(covered), len(lines) - len(set(lines)))


def test_odd_rows_pass_every_stage(spark, odd):
    assert {r.doc_id for r in drop_low_quality(spark, odd, "").collect()} == {None, 5, 6}
    kept = drop_near_duplicates(spark, odd, "")
    assert kept.columns == odd.columns and kept.where("doc_id = 6").count() == 1
    assert mask_live_secrets(spark, odd, "").count() == odd.count()
    assert draw_mixture(odd).where("text is null").count() == 0
    encoded = decode_ids(encode_texts(odd, frequent=3)).collect()
    assert len(encoded) == 8 and all((r.text or "") == r.decoded for r in encoded)
    empty = odd.limit(0)
    for step in (drop_low_quality, drop_near_duplicates, mask_live_secrets):
        assert step(spark, empty, "").count() == 0
    assert draw_mixture(empty).count() == 0 and encode_texts(empty).count() == 0


@pytest.mark.parametrize("step", [drop_low_quality, drop_near_duplicates, mask_live_secrets, mix_sources, encode_rows])
def test_stages_keep_columns_of_any_name(spark, step):
    names = ["key", "_key", "live", "kept", "base_failed", "_metrics", "class", "node", "band", "rank", "_id", "_kept", "_name",
             "_size", "_order", "_copies", "_copy", "_shard", "_place", "name", "_own", "ids", "word", "a.b", "_others", "c0"]
    docs = table(spark, [(1, prose(1), "a"), (2, prose(2), "b")]).drop("key")
    docs = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names])
    out = step(spark, docs, "")
    assert out.columns[:len(docs.columns)] == docs.columns and out.count() > 0
    assert all(r[docs.columns.index(n)] == f"{n}{r[0]}" for r in out.collect() for n in names)


def test_a_very_long_text_meets_the_length_rule(spark):
    assert all(rule.high is None for rule in BASE if rule.metric == "n_words")


def test_small_documents_are_taken_whole(spark):
    docs = table(spark, [(i, f" {prose(i, 5)}\n x", "s") for i in range(3000)] + [(9000 + i, prose(i, 50), "t") for i in range(90)])
    rows = plan_mixture(docs).where("source = 's'").collect()
    assert all(c.words == r._size for r in rows for c in r._copies)
    assert abs(sum(c.words for r in rows for c in r._copies) - rows[0]._target) <= rows[0]._size


def test_ownership_separates_examples_from_live_secrets(spark):
    copied, live = "token = exampleexample1", "password: s3cretvalue99xyz"
    docs = table(spark, [(i, f"{copied} é", f"s{i}") for i in range(6)] + [(9, f"é {live} {copied}", "s9")])
    found = {r.repository: r for r in scan_secrets(docs).collect()}
    assert [x.kind for x in found[0].certain] == ["assign"] and not found[0].live
    assert [(x.start, x.end) for x in found[9].live] == [(2, 2 + len(live))]
    assert {r.text for r in mask_live_secrets(spark, docs, "").where("doc_id = 9").collect()} == {f"é [SECRET] {copied}"}


def test_near_copies_share_a_class_and_others_do_not(spark):
    base = prose(7, 300).split()
    near = [" ".join([*base[:i * 9], "changed", *base[i * 9 + 1:]]) for i in range(30)]
    docs = table(spark, [(i, t, "s") for i, t in enumerate([*near, near[0], *(prose(100 + i) for i in range(10))])])
    classes = {r.doc_id: r["class"] for r in near_duplicate_classes(docs.select("doc_id", "text")).collect()}
    assert len({classes[i] for i in range(31)}) == 1 and len(set(classes.values())) == 11


def test_no_link_is_lost_among_many_half_alike_texts(spark):
    """Every text shares its first part with all others, and some also share the rest with one other text."""
    common = prose(50, 260)
    texts = [f"{common} {prose(1000 + i // 2, 140)} w{i}" for i in range(120)]
    docs = table(spark, [(i, t, "s") for i, t in enumerate(texts)]).select("doc_id", "text")
    classes = {r.doc_id: r["class"] for r in near_duplicate_classes(docs).collect()}

    def shingles(text):
        found = text.split()
        return {tuple(found[i:i + 5]) for i in range(len(found) - 4)}

    sets = [shingles(t) for t in texts]
    alike = {(i, j) for i in range(120) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert len(alike) == 60 and all(classes[i] == classes[j] for i, j in alike)
    assert len(set(classes.values())) == 60


def test_edited_copies_lose_no_link_within_a_band(spark):
    """Copies with up to eight edits of their own: few pairs are alike, though all share most words."""
    base, rnd = prose(60, 150).split(), random.Random(3)
    texts = []
    for i in range(150):
        at = {rnd.randrange(150) for _ in range(rnd.randrange(1, 9))}
        texts.append(" ".join(f"e{i}x{k}" if k in at else w for k, w in enumerate(base)))
    docs = table(spark, [(i, t, "s") for i, t in enumerate(texts)]).select("doc_id", "text")
    classes = {r.doc_id: r["class"] for r in near_duplicate_classes(docs).collect()}
    sets = [{tuple(x[i:i + 5]) for i in range(len(x) - 4)} for x in map(str.split, texts)]
    alike = [(i, j) for i in range(150) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    keyed = docs.selectExpr("doc_id", "'' AS key", "text")
    bands = {r.doc_id: set(r.bands) for r in band_table(keyed, document_frequency(docs.select("text"))).collect()}
    lost = [(i, j) for i, j in alike if classes[i] != classes[j]]
    assert len(alike) > 100 and len(lost) <= 0.01 * len(alike) and len(set(classes.values())) > 20
    assert not any(bands[i] & bands[j] for i, j in lost)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(60) if i != 30], "a string, b string")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {found[f"{i:03}"] for i in range(31)} == {"000"} and {found[f"{i:03}"] for i in range(31, 61)} == {"031"}


def test_fingerprints_follow_the_size_of_an_edit(spark):
    words = prose(8, 400).split()
    small, half = [*words[:390], *prose(9, 10).split()], [*words[:200], *prose(10, 200).split()]
    docs = table(spark, [(i, prose(i), "s") for i in range(40)])
    lexicon = build_lexicon(docs)
    row = spark.createDataFrame([tuple(" ".join(x) for x in (words, small, half))], "a string, b string, c string").select(*[
        likeness(fingerprint(F.col("a"), lexicon), fingerprint(F.col(c), lexicon)) for c in "abc"]).first()
    assert row[0] == 1 and row[0] > row[1] > row[2] > 0


def test_templates_round_trip_control_strings(spark):
    rnd = random.Random(2)
    for _ in range(2000):
        text = "".join(rnd.choice(["<", "s>", "/s>", "|im_end|>", "\\", "[", "INST]", "/INST]", "a"]) for _ in range(8))
        out = compile_template(TEMPLATE)(messages=[{"role": "assistant", "text": text}, {"role": text, "text": text}])
        assert unescape(escape(text)) == text
        assert read_turns("".join(out.pieces)) == [("assistant", text), (text, text)]
    out = compile_template("{% if 1 == 2 %}no{% elif x.y != 'a' %}{{ 'b' + 'c' | upper }}{% else %}z{% endif %}")(x={"y": 1})
    assert "".join(out.pieces) == "bC"
    with pytest.raises(TemplateError):
        compile_template("{% for x in y %}")
    turns = spark.createDataFrame([(1, 1, "assistant", "b"), (1, None, None, None), (1, 0, "user", "a")],
                                  "conv_id bigint, turn int, role string, text string")
    assert read_turns(format_conversations(turns).first().formatted) == [("", ""), ("user", "a"), ("assistant", "b")]


def test_piece_paths_equal_brute_force_and_move_no_rows(spark, odd):
    rnd = random.Random(8)
    pieces = {"".join(rnd.choice("ab▁é") for _ in range(rnd.randrange(1, 5))): (300 + i, -float(rnd.randrange(1, 9))) for i in range(60)}
    pieces.pop("é", None)
    words = ["", "é", "▁", *("".join(rnd.choice("ab é🎉▁") for _ in range(rnd.randrange(1, 12))) for _ in range(300))]

    def path(word: str) -> list[int]:
        marked, best = word.replace("▁", "\uffff").replace(" ", "▁"), [(0.0, [])]
        for end in range(1, len(word) + 1):
            ways = []
            for start in range(end):
                i, score = pieces.get(marked[start:end], (None, BYTES_SCORE))
                if i is not None or end == start + 1:
                    ids = [i] if i is not None else list(word[start].encode())
                    ways.append((best[start][0] + score, best[start][1] + ids))
            best.append(max(ways, key=lambda way: way[0]))
        return best[-1][1]

    found = encode_words(words, piece_tree(pieces, first_byte=0))
    assert [memoryview(ids).cast("i").tolist() for ids in found] == [path(w) for w in words]
    assert "Exchange" not in encode_texts(odd)._jdf.queryExecution().executedPlan().toString()


def test_mixture_meets_its_targets(spark):
    docs = table(spark, [(i, prose(i, 20 + i % 50), f"s{i % 3}") for i in range(300)] + [(999, prose(5), None), (1000, None, "s0")])
    rows = plan_mixture(docs).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        taken = sum(c.words for r in own for c in r._copies)
        assert abs(taken - own[0]._target) <= 1 and all(sum(c.words for c in r._copies) <= 2 * r._size for r in own)
    parts = split_quotas(np.array([100, 7, 0]), 8, 1)
    assert parts.sum(1).tolist() == [100, 7, 0] and parts.sum(0).max() - parts.sum(0).min() <= 1


def test_pages_keep_articles_and_lose_furniture(spark):
    body = lambda i: f"<div>Home About Contact Jobs</div><p>{prose(i, 20)}</p><div>All rights reserved here</div>"
    marked = "<nav>x</nav><article><h1>T &amp; U</h1><p>a <b>bo</b>ld<p>c<div class='comments'>no</div></article><footer>f"
    rows = [(i, "http://h.example/a", body(i)) for i in range(9)] + [(50, "u", marked), (51, None, None)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[50] == "T & U a bold c" and found[51] == "" and all(found[i] == prose(i, 20) for i in range(9))


def extracted(spark, pages, **options):
    """Texts of made-up pages of one host, by page number."""
    rows = [(i, f"http://h.example/{i}", html) for i, html in enumerate(pages)]
    return {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"), **options).collect()}


def test_pages_keep_phrases_and_mirrored_articles(spark):
    menu = "<ul><li>Home<li>About<li>Contact<li>Jobs<li>News</ul>"
    notice = " ".join(f"n{i}" for i in range(20))
    texts = [f"{prose(i, 20)} at the end of the day {prose(-i, 20)}" for i in range(1, 10)] + [prose(99, 60)] * 3
    found = extracted(spark, [f"{menu}<p>{x} <i>{notice}</i></p>" for x in texts])
    assert found == dict(enumerate(texts))


def test_furniture_is_counted_over_all_parts_of_a_host(spark):
    notice = "<div>This made up notice stands on some pages</div>"
    pages = [f"{notice if i % 3 == 0 else ''}<p>{prose(i, 20)}</p>" for i in range(60)]
    assert extracted(spark, pages, part_pages=1) == {i: prose(i, 20) for i in range(60)}


def test_marked_articles_lose_repeated_blocks(spark):
    menu = "<ul><li>Home<li>About<li>Contact<li>Jobs<li>News</ul>"
    quote = "<p>A line that a few articles quote</p>"
    found = extracted(spark, [f"<main>{menu}{quote if i < 4 else ''}<p>{prose(i, 20)}</p></main>" for i in range(12)])
    assert found == {i: ("A line that a few articles quote " if i < 4 else "") + prose(i, 20) for i in range(12)}


@pytest.mark.parametrize("html", [
    "<p class=notice>x<p>a b</p><p>c", "<div><p class=ad>x <b>y</b></div>a b<p>c", "<ul><li class=ad><ul><li>x</ul>y<li>a b</ul>c",
    "<table><tr><td class=ad>x<td>a b</table>c", "<dl><dt class=ad><p>x</p>y<dd>a b</dl>c"])
def test_unclosed_outside_parts_end(html):
    article, _, aside = split_page(f"<article>{html}</article>")
    assert [t for t in article.split() if t != BREAK] == ["a", "b", "c"] and "x" in aside.split()


def test_archives_restore_payloads(spark, scratch_dir):
    rows = [(1, "u", b"abc\r\n"), (2, "v\r\nx", b"\r\n\r\nWARC/1.1\r\n\r\n"), (3, None, b""), (4, "", None), (5, "q", b"abc\r\n")]
    path = f"{scratch_dir}/archives"
    write_archives(resolve_revisits(spark.createDataFrame(rows, "page_id bigint, url string, payload binary")).coalesce(1), path)
    found = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 5), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    assert found[2].payload == rows[1][2] and found[5].payload == rows[4][2] and found[1].payload_bytes == 5


def test_quality_score_on_held_out_rows(spark):
    good, bad = [(i, prose(i), "s") for i in range(200)], [(i, prose(i).replace(" ", " ## "), "s") for i in range(200, 400)]
    docs = table(spark, [*good, *bad, (900, None, "s"), (901, "", "s")])
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 400, 2)], "doc_id bigint, label int")
    scores = {r.doc_id: r.score for r in score_documents(docs, labels).collect()}
    held = range(1, 400, 2)
    assert sum((scores[i] > 0.5) == (i < 200) for i in held) / len(held) > 0.95
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1
