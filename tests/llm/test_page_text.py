"""Main text of pages: parts around articles, class names on wrappers, exact marginals and malformed markup. All pages are made up."""

import random
import time
from collections import Counter
from itertools import product

import pytest

from learnscope.llm import html_text
from learnscope.llm.html_text import BESIDE, FRAME, Element, TreeModel

BODY = "Some longer text of the article, with several words. " * 3
PAGE = "<html><body><nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav><div class=ad>Buy now</div>{}<footer>About us</footer></body></html>"


@pytest.fixture(scope="module")
def model(spark):
    random.seed(4)
    article = "<article><h1>Title {}</h1>" + "<p>" + BODY
    pages = spark.createDataFrame([(i, PAGE.format(article.format(i) * random.randint(1, 3))) for i in range(200)], "page_id int, html string")
    return html_text.train(pages)


@pytest.mark.parametrize("wrapper", [
    "<body class='has-sidebar'>{}</body>", "<div class='social-studies'>{}</div>", "<article class='post comments-open'>{}</article>",
    "<div class='sidebar'><article>{}</article></div>", "<main id=widget><div>{}</div></main>", "<div><div class=content>{}</div></div>", "{}"])
@pytest.mark.parametrize("trained", [True, False])
def test_class_names_of_wrappers_lose_no_article(model, wrapper, trained):
    page = PAGE.format(wrapper.format(f"<h1>Title</h1><p>{BODY}</p><p>{BODY}</p>"))
    assert html_text.main_text(page, model if trained else TreeModel.counted(Counter())) == f"Title\n{BODY.strip()}\n{BODY.strip()}"


@pytest.mark.parametrize("part", ["<form><p>{}</p></form>", "<div class='comments'><p>{}</p><p>{}</p></div>", "<aside>{}</aside>", "<div class='box cookie-notice'>{}</div>",
                                  "<section id=newsletter><h2>News</h2><p>{}</p></section>", "<nav><a href=x>{}</a></nav>", "<script>{}</script>", "<style>{}</style>", "<!-- {} -->"])
def test_parts_beside_the_article_go_even_if_long(model, part):
    part = part.replace("{}", BODY * 4)
    for page in (f"<article><p>{BODY}</p>{part}<p>End of it.</p></article>", f"<div><p>{BODY}</p>{part}<p>End of it.</p></div>"):
        assert html_text.main_text(PAGE.format(page), model) == f"{BODY.strip()}\nEnd of it."


def test_marginals_equal_an_enumeration(model):
    random.seed(8)
    for _ in range(30):
        elements = [Element(-1, "html", ())]
        for i in range(1, 7):
            names = random.choice([(), (), ("ad",), ("unheard-of",)])
            elements.append(Element(random.randrange(i), random.choice(["p", "div", "article", "li", "footer"]), names, random.choice([0, 15, 400]), 0, "ad" in names))
        silent = [False]
        for e in elements[1:]:
            silent.append(elements[e.parent].named or silent[e.parent])
        total, sums = 0.0, [[0.0] * 3 for _ in elements]
        for states in product(range(3), repeat=len(elements)):
            weight = model.child[FRAME][states[0]] * model.evidence(elements[0])[states[0]]
            for i, e in enumerate(elements[1:], 1):
                row = [a * b for a, b in zip(model.child[states[e.parent]], model.evidence(e))]
                weight *= row[states[i]] / (sum(row) if silent[i] else 1)
            total += weight
            for found, state in zip(sums, states):
                found[state] += weight
        for found, expected in zip(model.marginals(elements), sums):
            assert found == pytest.approx([x / total for x in expected], abs=1e-9)


def test_malformed_pages_parse_in_linear_time(model):
    start = time.monotonic()
    for page in ("<div>" * 50_000 + "</p>" * 50_000, "<div></section>" * 50_000, "<p>x" * 50_000 + "</html>" * 9, "<" * 100_000, "<a href='" * 20_000):
        html_text.main_text(page, model)
    assert time.monotonic() - start < 20


def test_odd_pages(spark, model):
    long = PAGE.format("<article>" + f"<p>{BODY}</p>" * 20_000 + "</article>")
    rows = [(1, None), (2, ""), (3, "plain words"), (4, long), (5, PAGE.format("")), (6, f"<p>{BODY}"), (6, f"<p>{BODY}"), (None, f"<p>{BODY}")]
    pages = spark.createDataFrame([(i, h, "old") for i, h in rows], "page_id int, html string, text string")
    found = html_text.extract(pages, model)
    assert found.columns == ["page_id", "text"]
    texts = Counter(map(tuple, found.collect()))
    assert texts[1, ""] == texts[2, ""] == texts[5, ""] == texts[None, BODY.strip()] == 1 and texts[6, BODY.strip()] == 2
    assert texts[4, "\n".join([BODY.strip()] * 20_000)] == 1
    assert html_text.parse("<body>plain words")[0][-1].tag == "text" and html_text.marked_states(html_text.parse(PAGE.format("<main>x"))[0])[-1] == BESIDE
