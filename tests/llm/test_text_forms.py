"""Chat formatting, page text and token counts. All chats and pages are made up for the tests."""

import os
import random
import time

from pyspark.sql import functions as F

from cohortforge.llm.chat import format_conversations, read_loss_text, read_turns
from cohortforge.llm.html_text import extract_text, main_text
from cohortforge.llm.token_counts import MODEL_FILE, count_tokens

from .helpers import documents, odd_documents

PROSE = "This is a long text with the words of a language and it is good for you to read."


def _read(whole):
    rows = whole.select("conversation", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    return {r.conversation: ([tuple(t) for t in r.turns], r.loss) for r in rows}


def test_chats_read_back_as_they_were(spark):
    rng = random.Random(1)
    parts = ["</turn>", "<turn>", "\\", "\n", "assistant", "</turn", "%0A", "ä🙂", " ", "$1", "user\n"]
    text = lambda: "".join(rng.choice(parts) for _ in range(rng.randrange(0, 9)))
    chats = {c: [(rng.choice(["user", "assistant", "a\nb%0A\\"]), text()) for _ in range(rng.randrange(1, 7))] for c in range(150)}
    rows = [(c, i, *turn) for c, turns in chats.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    got = _read(format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert got == {c: (turns, "".join(t for r, t in turns if r == "assistant")) for c, turns in chats.items()}


def test_deltas_edits_and_regenerations_fold(spark):
    events = [
        (1, 1, "q", "user", "delta", "Hel"), (1, 2, "q", "user", "delta", "lo"), (1, 3, "a", "assistant", "delta", "bad"), (1, 4, "a", "assistant", "regenerate", None),
        (1, 5, "a", "assistant", "delta", "go"), (1, 6, "a", "assistant", None, "od"), (1, 7, "q", "user", "edit", "Bye"), (1, 8, "q", "user", "delta", "!"),
    ]
    table = spark.createDataFrame(events, "conv_id long, turn long, message string, role string, kind string, text string")
    assert _read(format_conversations(table, message_col="message", kind_col="kind")) == {1: ([("user", "Bye!"), ("assistant", "good")], "good")}


def test_odd_chat_rows(spark):
    rows = [(None, 0, "user", "x"), (2, None, "assistant", None), (2, 0, None, "b"), (2, 0, None, "b"), (2, 0, None, "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert _read(format_conversations(table)) == {None: ([("user", "x")], ""), 2: ([("", "a"), ("", "b"), ("", "b"), ("assistant", "")], "")}
    assert format_conversations(table.limit(0)).count() == 0


def test_page_text(spark):
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
        <div class="cookie-notice">{PROSE}</div><article><h1>Head&amp;line</h1><p>Short <b>bo</b>ld.<p>{PROSE}<br>More.<script>x("</p>")</script>
        <ul class="comments"><li>{PROSE}</li></ul><p>End.</article><aside>{PROSE}</aside><form>Name</form><footer>&copy; me</footer></body>"""
    assert main_text(page) == f"Head&line Short bold. {PROSE} More. End."
    assert main_text(f"<div><a href=x>One</a> <a>Two</a></div><h2>Head</h2><div>{PROSE}</div><p>Bye</p>") == f"Head {PROSE} Bye"
    assert [main_text(x) for x in ("", "plain", "a < b &nosuch; <!-- open", "</p></div>x<p", '<p class="open>x')] == ["", "plain", "a < b &nosuch;", "x<p", "x"]
    got = extract_text(odd_documents(spark), html_col="text", into="score")
    assert got.count() == 11 and got.where("doc_id = 1").first().score == ""


def test_page_text_inside_wrappers_of_the_whole_page():
    article = f"<article><header class='entry-header'><h1>Head</h1></header><p>{PROSE}</p><form>Name</form></article>"
    wrappers = ["div class='content has-sidebar'", "div class='no-sidebar'", "div class='sidebar-right'", "div id=page-with-banner", "form id=page", "div class='elementor-widget'"]
    for wrapper in wrappers:
        end = wrapper.split()[0]
        page = f"<body><{wrapper}><nav>Menu</nav>{article}<div class='sidebar'>{PROSE}</div></{end}><footer>{PROSE}</footer></body>"
        assert main_text(page) == f"Head {PROSE}", wrapper
    for wrapper in ["div class='content has-sidebar'", "div class='layout--no-sidebar'", "form id=page"]:
        assert main_text(f"<{wrapper}><nav>Menu</nav><div><h1>Head</h1><p>{PROSE}</p></div></{wrapper.split()[0]}>") == f"Head {PROSE}", wrapper
    for wrapper in ["div class='comments'", "aside", "div class='related-posts'", "div id=sidebar"]:
        assert main_text(f"{article}<{wrapper}><article>{PROSE}</article></{wrapper.split()[0]}>") == f"Head {PROSE}", wrapper
    assert main_text(f"<p>{PROSE} {PROSE}</p><form>{PROSE}</form>") == f"{PROSE} {PROSE}"


def test_page_text_in_other_languages_and_with_broken_links():
    for prose in (
        "Il fiume attraversa la città vecchia e scende lento verso il mare, dove i pescatori aspettano l'alba.",
        "Rzeka płynie przez stare miasto i powoli zmierza ku morzu.", "Река течёт через старый город и медленно спускается к морю.", "河水穿过古城,缓缓流向大海。",
    ):
        assert main_text(f"<nav><a href=/>Home</a></nav><article><p>{prose}</p><p><a href=x>More</a></p></article>") == prose
        assert main_text(f"<div><a href=/>Home</a></div><div>{prose}</div>") == prose
    assert main_text(f"<a name=top><article><h1>Head</h1><p>{PROSE}</p></article>") == f"Head {PROSE}"
    assert main_text(f"<p>{PROSE} <a href=x>unclosed</p><p>{PROSE}</p>") == f"{PROSE} unclosed {PROSE}"
    assert main_text(f"<a href=x><div>Card</div><div>{PROSE}</div></a><p>{PROSE} Own.</p>") == f"{PROSE} Own."


def test_page_text_takes_time_in_proportion_to_broken_markup():
    start = time.process_time()
    for broken in ("<script ", "<!-- ", "<a ", "<p class='", "</p ", "<a href=x>", "<div>", '<b "'):
        for end in ("", ">", "x > y"):
            main_text("x > " + broken * (1_000_000 // len(broken)) + end)
    assert time.process_time() - start < 120
    assert main_text("a<script>b <c") == "a" and main_text("a<!-- b > c") == "a" and main_text("a<!-- b --> c <!-- d") == "a c"


def test_token_counts_equal_the_tokenizer(spark):
    from sentencepiece import SentencePieceProcessor

    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        model = f.read()
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "▁", "the", "inter", "national", "<s>", "ß", "漢字", "🙂", "12", "\r", "\xa0", "ing", "."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(0, 30))) for _ in range(3000)] + [None, "", " ", "\n"]
    got = count_tokens(documents(spark, texts), model).orderBy("doc_id").collect()
    processor = SentencePieceProcessor(model_proto=model)
    assert [r.n_tokens for r in got] == [len(processor.encode(t or "")) for t in texts]
    assert count_tokens(odd_documents(spark), model).where("n_tokens is null").count() == 0
