"""Language, benchmark leaks and page text on rows made here."""

import os
import random

from pyspark.sql import functions as F

from tidewater.llm import decontaminate, language_id, page_text
from tidewater.sources.tables import read_table


def table(spark, name):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), name)


def test_languages_of_held_out_documents(spark):
    docs = table(spark, "documents")
    learned = language_id.learn(docs.filter("doc_id % 3 > 0"))
    judged = language_id.add_language(docs.filter("doc_id % 3 = 0 AND text IS NOT NULL"), learned)
    right = judged.filter("lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    odd = spark.createDataFrame([(None, 1), ("", 1), ("12 !", 1), ("漢字", 1), ("🙂👍🏽 。", 1)], "text string, score int")
    found = [tuple(r) for r in language_id.add_language(odd, learned).select("lang_pred", "score").collect()]
    assert found[:3] == [("und", 0.0)] * 3 and found[3][0] in learned["names"]
    assert found[4] == ("und", 0.0)
    nothing = language_id.learn(docs.limit(0))
    assert {r.lang_pred for r in language_id.add_language(odd, nothing).collect()} == {"und"}


def test_more_languages_than_bits_in_a_word(spark):
    # Invented languages: each has words of its own.
    texts = []
    for i in range(130):
        letters = random.Random(i)
        words = ["".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(12)]
        texts.append((i, " ".join(words * 2), f"l{i:03}"))
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language_id.learn(docs)
    assert len(model["names"]) == 130
    found = language_id.add_language(docs, model).select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 120


ITEM = "A train leaves for Paris with 120 people and 40 bags. In Paris 35 people leave it, how many people are left?"


def test_leaks_with_changed_names_and_numbers(spark):
    texts = [
        f"Something before. {ITEM} Something after that.",
        ITEM.upper(),
        "Well. " + ITEM.replace("Paris", "Berlin").replace("120", "300").replace("35", "77"),
        ITEM.replace("Paris", "Berlin", 1),                      # one city became two
        "A train leaves for Paris with many people, and nobody knows how many.",
        None, "", ITEM[:30],
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1)],
                                 "doc_id long, text string, share int")
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "too short"), (4, "six words make a short item")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed_slots for r in decontaminate.find_leaks(docs, items).collect()}
    assert found.keys() == {(0, 1), (1, 1), (2, 1)}
    assert found[0, 1] == 0 and found[2, 1] == 4
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0
    assert decontaminate.find_leaks(docs.limit(0), items).count() == 0


def leaks_of(spark, item, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    return {r.doc_id for r in found.collect()}


def test_leaks_whose_numbers_coincide_or_names_begin_sentences(spark):
    assert leaks_of(spark, ITEM, [ITEM.replace("120", "50").replace("40", "50")]) == {0}
    hours = "The first lamp burns for 1 hour and the second one burns for 3 hours, which of them burns longer?"
    assert leaks_of(spark, hours, [hours.replace("1 hour", "2 hours")]) == {0}
    rice = "Tom buys 3 kg of rice. Tom pays 4 dollars per kg. How much does Tom pay?"
    assert leaks_of(spark, rice, [rice.replace("Tom", "Anna"), "Well. " + rice.replace("Tom", "Anna")]) == {0, 1}


def test_leaks_with_changed_words_and_long_quotes(spark):
    short = "which of the seven old bridges over the river was built first by the town council"
    changed = [short.replace("river", "canal"), short.replace("over", "across"), short.replace("the river", "the wide river")]
    assert leaks_of(spark, short, [*changed, "the seven old bridges over there are closed today"]) == {0, 1, 2}
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ra") for b in "bcdfghklmn"][:59]
    quote = "it was said that " + " ".join(words[20:45]) + " and nothing else"
    assert leaks_of(spark, " ".join(words), [quote, " ".join(words[20:32])]) == {0}
    assert leaks_of(spark, "six words make a short item", ["we make a short trip", "six words made a short item"]) == {1}


def test_leaks_in_scripts_without_spaces(spark):
    chinese = "小明有120个苹果，他每天吃3个苹果，还送给邻居5个苹果。请问几天以后小明的苹果会全部吃完？"
    thai = "แม่ซื้อมะม่วง 12 ผลในราคาผลละ 5 บาท แล้วขายไป 7 ผล แม่เหลือมะม่วงกี่ผล"
    other = "昨天下午的会议讨论了新的图书馆计划，大家都同意明年春天开始动工，费用由市政府承担。"
    assert leaks_of(spark, chinese, [f"前面的话。{chinese}后面的话。", chinese.replace("120", "90").replace("3", "4"), other]) == {0, 1}
    assert leaks_of(spark, thai, [f"{thai} จบ", thai.replace("12", "20"), thai[:12]]) == {0, 1}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page"><header>Site</header>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="promo">Subscribe to our letters</div>%s
<section id="comments"><article class="comment"><p>First!</p></article></section><footer>&copy; us</footer></body>"""


def test_page_text(spark):
    article = ("<article><h1>Caf&eacute;  &amp;\n tea</h1><p><b>One</b> two<br>three<p>Four"
               "<script>var t='</p>';</script></article>")
    pages = [(1, "http://a.test/1", PAGE % article), (2, None, None), (3, "x", ""),
             (4, "http://a.test/4", "plain &lt;text"), (5, "http://a.test/5", PAGE % "<div><p>No article <i>here</i></div>"),
             (1, "http://a.test/1", PAGE % article)]
    # A site whose own line carries no mark, and an article that it shows many times.
    line = "<div class='x'>All about our town</div>"
    pages += [(i, f"http://b.test/{i}", f"<body>{line}<div><p>Story {i} of the day</p></div>") for i in range(10, 40)]
    pages += [(i, f"http://b.test/{i}", f"<body>{line}<div><p>The same long story on many pages</p></div>")
              for i in range(40, 90)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit(1))
    found = page_text.extract_text(rows).collect()
    text = {r.page_id: r.text for r in found}
    assert len(found) == len(pages) and all(r.n_chars == len(r.text) for r in found)
    assert text[1] == "Café & tea\nOne two three\nFour"
    assert (text[2], text[3], text[4], text[5]) == ("", "", "plain <text", "No article here")
    assert text[12] == "Story 12 of the day" and text[50] == "The same long story on many pages"


def test_class_that_mentions_a_sidebar_is_kept():
    page = """<body><div class="content has-sidebar no_comments"><p>Main text.</p></div>
    <div class="left-sidebar">Links</div></body>"""
    assert [text for _, text in page_text.blocks(page)] == ["Main text."]


def test_site_tree_decides_what_a_page_says(spark):
    """Invented sites: a story beside a teaser, a notice longer than the stories, a host of three pages."""
    notice = "<div class='low'>" + "We keep this long text on every single page of our site. " * 5 + "</div>"
    story = "<div class='text'><p>Story {0} tells of the {0}th day.</p></div>"
    teaser = "<article class='teaser'><p>Read what happens next in our town</p></article>"
    pages = [(i, f"http://a.test/{i}", f"<body>{story.format(i)}{teaser}{notice}</body>") for i in range(1, 40)]
    pages += [(i, f"http://b.test/{i}", f"<body>{story.format(i)}{notice}</body>") for i in range(41, 44)]
    pages += [(50, "http://c.test/", f"<body>{story.format(50)}<article><p>Another story</p></article></body>"),
              (51, "http://d.test/", "<body><p>Before <a href='x>link</a> after</p></body>")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    text = {r.page_id: r.text for r in page_text.extract_text(rows).collect()}
    for i in [*range(1, 40), *range(41, 44)]:
        assert text[i] == f"Story {i} tells of the {i}th day."
    assert text[50] == "Story 50 tells of the 50th day.\nAnother story" and text[51] == "Before link after"
    assert page_text.extract_text(rows.limit(0)).count() == 0
