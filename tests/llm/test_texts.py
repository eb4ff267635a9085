import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from stocksync.llm.decontamination import index_benchmark, remove_contaminated, with_benchmark_matches
from stocksync.llm.fingerprints import LIKENESS_LANES, combine_lanes, compare_with_edits, likeness, with_lanes
from stocksync.llm.html_text import extract_text, visible_text
from stocksync.llm.language import identify_language, train_language_model
from stocksync.llm.queries import find_benchmark_text
from stocksync.llm.toxicity import LexiconAutomaton, toxicity_score, train_toxicity_model
from stocksync.sources.tables import read_table
from tests.helpers import tables_dir


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


@pytest.mark.parametrize("part_words", [1_000_000, 20])
def test_benchmark_matches_equal_brute_force(spark, part_words):
    rng = random.Random(3)
    words = ["wa", "we", "wi", "Wo", "wü", "w1"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([3, 9, 10, 11, 14, 25])))) for i in range(8)]
    items += [(8, None), (9, " .. "), (None, "only here and there"), (3, items[0][1]), (11, items[5][1])]
    texts = [None, "", "?", "Only here, AND there!", items[0][1], "x " + items[1][1] + "," + items[1][1]]
    texts += [" ".join(rng.choices(words + ["other"] * 2, k=rng.randint(0, 300))) for _ in range(150)]
    texts += [f"{a} zz {b[: len(b) // 2]} {a}".upper() for (_, a), (_, b) in zip(items[:7], items[1:8], strict=True)]
    docs = spark.createDataFrame([(i, t, "m") for i, t in enumerate(texts)], "doc_id long, text string, matches string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert (len(list(index_benchmark(benchmark, part_words=part_words))) > 1) == (part_words == 20)
    found = with_benchmark_matches(docs, benchmark, part_words=part_words).select("doc.doc_id", F.col("found").alias("f")).collect()
    clean = {r.doc_id for r in remove_contaminated(docs, benchmark, part_words=part_words).collect()}
    assert len(found) == len(texts)
    for row in found:
        own, hit, names = plain_words(texts[row.doc_id]), set(), set()
        for item_id, text in items:
            item = plain_words(text)
            size = min(10, len(item))
            for at in range(len(item) - size + 1) if size else ():
                for p in range(len(own) - size + 1):
                    if own[p : p + size] == item[at : at + size]:
                        hit.update(range(p, p + size))
                        names.add(item_id)
        assert (row.f.n_words, row.f.n_hit) == (len(own), len(hit)), row
        assert {m.item_id for m in row.f.matches} == {None if n is None else str(n) for n in names}
        assert (row.doc_id in clean) == (not hit)
        for m in row.f.matches:
            part = own[m.start : m.start + m.n_words]
            assert any(str(i) == str(m.item_id) and plain_words(t)[m.item_start : m.item_start + m.n_words] == part for i, t in items)
    assert remove_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_fingerprints(spark):
    rng = random.Random(4)
    text = lambda: "\n".join(" ".join(f"v{rng.randrange(9999)}" for _ in range(40)) for _ in range(8))
    texts = [text() for _ in range(60)] + [None, "", "ä", "a\n\nb", "b\n\na", "\n"]
    rows = [(i * 7 - 50, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lanes int").repartition(4)
    got = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    order = sorted(rows, key=lambda r: -r[0])
    for (doc_id, text, _), (next_id, following, _) in zip(order, order[1:] + order[:1], strict=True):
        text, half, row = text or "", len(text or "") // 2, got[doc_id]
        edited = text[: len(text) - half] + (following or "")[:half]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint == row.edited_fingerprint) == (sorted(text.split("\n")) == sorted(edited.split("\n")))
        assert (row.fingerprint == got[next_id].fingerprint) == (sorted(text.split("\n")) == sorted((following or "").split("\n")))
        if len(text) > 100 and following and len(following) > 100:
            assert 0.2 < row.near_edited < 0.8 and row.near_next < 0.5
    one = compare_with_edits(docs.where("doc_id = 6")).first()
    assert one.near_next == 1.0
    assert compare_with_edits(docs.limit(0)).count() == 0


def test_fingerprints_add_up(spark):
    row = spark.createDataFrame([("a b\nc d\ne", "c d", "e\na b")], "whole string, one string, rest string")
    for name in ("whole", "one", "rest"):
        row = with_lanes(row, name, f"{name}_lanes")
    got = row.select(
        "whole_lanes", "rest_lanes", combine_lanes(F.col("one_lanes"), F.col("rest_lanes")).alias("sum"),
        combine_lanes(F.col("whole_lanes"), F.col("one_lanes"), -1).alias("difference"),
    ).first()
    assert len(got["sum"]) == 5 + LIKENESS_LANES
    assert got["sum"] == got.whole_lanes and got.difference == got.rest_lanes


def test_fingerprints_of_near_copies_stay_near(spark):
    rng = random.Random(5)
    words = [f"v{rng.randrange(9999)}" for _ in range(400)]
    edits = [["new", *words], words[1:], words[:200] + ["new"] + words[200:], words[:9] + words[10:]]
    rows = [(" ".join(words), " ".join(edit)) for edit in edits]
    docs = with_lanes(with_lanes(spark.createDataFrame(rows, "text string, copy string"), "text", "a"), "copy", "b")
    assert all(r.near > 0.9 for r in docs.select(likeness(F.col("a"), F.col("b")).alias("near")).collect())


def test_fingerprints_count_every_bit(spark):
    words = [f"w{i}" for i in range(1200)]
    rows = [(" ".join(words[at : at + 8]), " ".join(words)) for at in range(1193)]
    lanes = with_lanes(spark.createDataFrame(rows, "one string, whole string"), "one", "lanes").select("lanes", "whole")
    total = [sum(lane) for lane in zip(*[r.lanes[4:] for r in lanes.collect()], strict=True)]
    assert with_lanes(lanes.limit(1), "whole", "lanes").first().lanes[4:] == total


SENTENCES = {
    "aa": "the quick house and the river were with them near this water",
    "bb": "das schnelle haus und der fluss waren mit ihnen nahe diesem wasser",
}


def test_languages(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(SENTENCES[lang].split(), k=30)), lang) for i in range(60) for lang in SENTENCES]
    rows += [(200, None, "aa"), (201, "the", None), (202, "", "bb")]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    cases = {"The river, THE water!": "aa", "Wasserfluss dieses": "bb", "thequick": "aa", "12 ?!": "und", "": "und", None: "und"}
    docs = spark.createDataFrame([(t, "x") for t in cases], "text string, lang string")
    found = docs.select("text", identify_language(F.col("text"), model, spark).alias("f")).collect()
    assert {r.text: r.f.lang for r in found} == cases
    assert all(0 <= r.f.score <= 1 for r in found)
    nothing = train_language_model(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert docs.select(identify_language(F.col("text"), nothing, spark).alias("f")).where("f.lang <> 'und'").count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(7)
    terms = {"".join(rng.choices("abc", k=rng.randint(4, 7))): rng.random() < 0.7 for _ in range(12)}
    automaton = LexiconAutomaton(terms)
    for _ in range(3000):
        word = "".join(rng.choices("abcd", k=rng.randint(0, 9)))
        want = 2
        for term, fuzzy in terms.items():
            least = min(distance(term, word[:n]) for n in range(len(word) + 1))
            if least == 0 or (least == 1 and fuzzy and len(term) >= 5):
                want = min(want, least)
        assert automaton.match(word)[0] == want, (word, terms)


def test_toxicity(spark):
    # Invented sentences; "grobnik" and "blerfing" stand in for insults.
    rng = random.Random(8)
    filler = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    sentence = lambda: " ".join(rng.choices(filler, k=40))
    rows = [(i, f"{sentence()} {rng.choice(['grobnik', 'blerfing'])} {sentence()}", 1) for i in range(60)]
    rows += [(100 + i, f'{sentence()} he said "you grobnik" then {sentence()}' if i % 60 == 0 else sentence(), 0) for i in range(300)]
    rows += [(900, None, None), (901, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity_model(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), min_evidence=15)
    cases = {
        "you grobnik wordaa": True, "Such BLERFING": True, "what a grobnyk": True, "you gr0bnik": True, "all bl*rfing": True, "word4aa": False, "wordaa wordab": False, "": False, None: False,
        'he said "you grobnik" then wordaa': False,
    }
    scored = spark.createDataFrame([(t, 1) for t in cases], "text string, toxic int").select("text", toxicity_score(F.col("text"), model, spark).alias("s"))
    assert {r.text: r.s >= 0.3 for r in scored.collect()} == cases, model
    none = train_toxicity_model(docs.limit(0), docs.limit(0).select("doc_id", "toxic"))
    assert spark.range(1).select(toxicity_score(F.lit("x"), none, spark).alias("s")).first().s < 0.3


PAGE = """<html><head><title>No</title><style>p{}</style><body hidden=""></body><p>One <b>bold</b>
 word<p>Two<br>lines<div>Block<div style="display: none">secret</div></div>
<ul><li>first<li>second<ol start=3><li>deep</ol></ul>
<table><tr><th>Name<th>Pieces<tr><td>Bolt M8<td>12<tr><td>Nut<td>7</table>
<pre>  a
   b</pre><!-- note --><script>var t="</p>";</script>end &amp; &lt;out&gt;"""


def test_html(spark):
    page = PAGE.replace('<body hidden=""></body>', "<body>")
    assert visible_text(page).split("\n") == [
        "One bold word", "", "Two", "lines", "", "Block", "", "- first", "- second", "", "  3. deep", "",
        "Name     Pieces", "Bolt M8  12", "Nut      7", "", "  a", "   b", "", "end & <out>",
    ]
    odd = [None, "", "plain", "<div>" * 5000 + "deep", "<ul><li>" * 300 + "x", "<table><td>" * 300 + "y", "</p></td><td>a</td>", "<", "<!doctype", "<p hidden>no<p>yes"]
    pages = spark.createDataFrame([(i, "u", t) for i, t in enumerate(odd)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got[0] == got[1] == "" and got[2] == "plain" and got[3] == "deep" and got[9] == "yes" and "x" in got[4] and "y" in got[5]


def test_text_between_table_cells_comes_before_the_table():
    assert visible_text("<table><tr>Total <td>5</table>").split("\n") == ["Total", "5"]
    assert visible_text("<table><tr> <td>a</td> \n <td>b</td>sum<tr><td>c</table>").split("\n") == ["sum", "a  b", "c"]


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("<head><title>T</title>plain text", ["plain text"]),
        ("<title>T</title>hello", ["hello"]),
        ("<head><meta charset=x><b>bold</b> words", ["bold words"]),
        ("<select><optgroup><option>x<option>y</select>", ["x", "y"]),
        ("<textarea>one\n  two</textarea>", ["one", "  two"]),
        ("<svg><title>no</title><defs><text>no</text></defs><path/><text>drawn</text></svg>", ["drawn"]),
        ("<table><tr><th colspan=2>Both<th>C<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e</table>", ["Both  C", "a  b  c", "   d  e"]),
        ("<table><tr><td>" + "w" * 90 + "<td>x<tr><td>a<td>b</table>", ["w" * 90 + "  x", "a  b"]),
        ("<ul><li>a</li><ul><li>b</li></ul></ul>", ["- a", "- b"]),
        ("<table><tr><form><td>u<td>v</form></table>", ["u  v"]),
    ],
)
def test_all_visible_text_stays(page, lines):
    assert visible_text(page).split("\n") == lines


@pytest.mark.parametrize("tag", ["div", "b", "ul><li", "table><tr><td"])
def test_very_deep_pages_keep_their_text_in_order(tag):
    """100,000 open elements: the work grows with the page, not with its square."""
    words = visible_text("".join(f"<{tag}>{i} " for i in range(100_000))).replace("- ", "").split()
    assert words == [str(i) for i in range(100_000)]


def test_hidden_parts_stay_hidden_at_any_depth():
    assert visible_text("<div>" * 600 + "<p hidden><b>no</b></p>" + "yes") == "yes"


def test_benchmark_job_names_the_items(spark):
    root = tables_dir("sf0.001")
    items = [(str(r.item_id), plain_words(r.text)) for r in read_table(spark, root, "benchmark").collect()]
    windows = {}
    for item_id, words in items:
        for at in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item_id)
    sizes = {len(window) for window in windows}
    texts = {r.doc_id: plain_words(r.text) for r in read_table(spark, root, "documents").collect()}
    rows = find_benchmark_text(spark, root).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for row in rows:
        words, hit, names = texts[row.doc_id], set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    names |= found
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (len(words), len(hit), len(names), digest, bool(hit))
