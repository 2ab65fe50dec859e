"""Text corpus operators against brute-force versions on small, made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tessera.llm import (
    chat,
    mixing,
    near_duplicates,
    packing,
    page_text,
    quality_rules,
    sharding,
    suffix_dedup,
    token_counts,
    vector_search,
)

SCHEMA = "doc_id long, text string, source string, row string, key string"


def made_up_texts() -> list[tuple]:
    """Random words with copies, near copies, shared passages, nulls and repeated rows."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdéß", k=rng.randint(1, 7))) for _ in range(400)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    passage = say(70)
    texts = [say(rng.randint(1, 120)) for _ in range(40)] + [f"{say(30)} {passage} {say(30)}" for _ in range(8)]
    near = say(200).split(" ")
    for i in range(8):
        near[i * 20] = "changed"
        texts.append(" ".join(near))
    texts += [texts[3], texts[3], "", None, "a", "x " * 3000, (say(12) + "\n") * 6]
    rows = [(i if i != 20 else None, t, f"s{i % 3}" if i % 7 else None, "r", "k") for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5]]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def order_of(doc_id):
    return 1 << 62 if doc_id is None else doc_id


def test_repeated_passages(docs, rows):
    first = {}
    for i, t, *_ in rows:
        b = (t or "").encode()
        for p in range(len(b) - 49):
            first[b[p : p + 50]] = min(first.get(b[p : p + 50], 1 << 63), order_of(i))
    want = Counter()
    for i, t, *_ in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for p in range(len(b) - 49):
            if first[b[p : p + 50]] < order_of(i):
                gone[p : p + 50] = b"\1" * 50
        spans = len(re.findall(b"\1+", bytes(gone)))
        want[i, bytes(c for c, g in zip(b, gone) if not g), len(b), sum(gone), spans] += 1
    got = suffix_dedup.remove_repeated_passages(docs)
    assert Counter((r.row.doc_id, bytes(r.kept), *r[2:]) for r in got.collect()) == want
    cut = suffix_dedup.cut_documents(docs)
    assert cut.columns == docs.columns and cut.where(~F.is_valid_utf8("text")).count() == 0


def test_passage_removal_takes_a_small_multiple_of_its_texts_in_memory():
    rng = np.random.default_rng(3)
    # Made-up texts, each held by two documents, so that every anchor is a repeated one.
    texts = [rng.integers(97, 123, 4_000, np.uint8).tobytes() for _ in range(500)]
    docs = pa.table({"id": np.arange(1_000), "text": pa.array(texts * 2, pa.binary()), "row": np.arange(1_000)})
    chunks = {0: docs.slice(0, 500), 1: docs.slice(500)}
    size, key, peaks = sum(map(len, texts)), lambda n: (pa.scalar(n),), {}

    def measured(step, *args):
        tracemalloc.start()
        out = step(*args)
        name = step.__qualname__.split(".")[0]
        peaks[name] = max(peaks.get(name, 0), tracemalloc.get_traced_memory()[1] / size)
        tracemalloc.stop()
        return out

    hashes = pa.concat_tables([measured(suffix_dedup.hash_runs(50, 1), key(n), t) for n, t in chunks.items()])
    marks = measured(suffix_dedup.repeated_hashes, key(0), hashes)
    of = lambda table, n: table.filter(pc.equal(table["chunk"], n))
    step = suffix_dedup.suffix_runs(50, 1)
    runs = pa.concat_tables([measured(step, key(n), t, of(marks, n)) for n, t in chunks.items()])
    spans = measured(suffix_dedup.merge_bucket(50), key(0), runs)
    left = [measured(suffix_dedup.cut_spans, key(n), t, of(spans, n)) for n, t in chunks.items()]
    assert [t["n_removed"].to_pylist() for t in left] == [[0] * 500, [4_000] * 500]
    assert [t["n_spans"].to_pylist() for t in left] == [[0] * 500, [1] * 500]
    assert peaks["suffix_runs"] < 30 and peaks["merge_bucket"] < 60 and peaks["cut_spans"] < 10


def test_removed_runs_join_spans_that_touch_but_not_across_texts():
    offsets = np.array([0, 100, 100, 300])
    spans = np.array([[150, 210], [40, 100], [100, 150], [0, 50], [20, 30], [220, 300]])
    runs = suffix_dedup.removed_runs(spans, offsets)
    assert np.stack(runs, 1).tolist() == [[0, 100, 0], [100, 210, 2], [220, 300, 2]]
    assert [len(x) for x in suffix_dedup.removed_runs(spans[:0], offsets)] == [0, 0, 0]


def test_repeated_hashes_take_no_longer_in_many_runs():
    """Each bucket gets a run from every chunk, so the time must follow the hashes and not the runs."""
    hashes = np.random.default_rng(3).integers(0, 60_000, 100_000).astype(np.uint32)
    value, count = np.unique(hashes, return_counts=True)
    often = set(value[count > 1].tolist())
    seconds = {}
    for n in (10, 2_000):
        runs = [np.sort(x) for x in np.array_split(hashes, n)]
        table = pa.table({"bucket": [0] * n, "chunk": list(range(n)), "hashes": [x.tobytes() for x in runs]})
        begin = time.process_time()
        got = suffix_dedup.repeated_hashes((), table).to_pylist()
        seconds[n] = time.process_time() - begin
        kept = {r["chunk"]: np.frombuffer(r["hashes"], np.uint32).tolist() for r in got}
        wanted = {i: sorted(often & set(x.tolist())) for i, x in enumerate(runs)}
        assert kept == {i: x for i, x in wanted.items() if x}
    assert seconds[2_000] < 10 * seconds[10] + 0.5


def test_near_duplicates(docs, rows):
    sets = []
    for _, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    near = lambda a, b: bool(a) and bool(b) and len(a & b) >= 0.8 * len(a | b)
    links = [[j for j in range(len(sets)) if j != i and near(sets[i], sets[j])] for i in range(len(sets))]
    got = near_duplicates.link_near_duplicates(docs)
    want = Counter((rows[i][0], len(x)) for i, x in enumerate(links))
    assert Counter((r.doc_id, r.n_links) for r in got.collect()) == want
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    left = [r.text for r in kept.collect()]
    assert sum("changed" in (t or "") for t in left) == 1 and left.count(rows[3][1]) == 1


def test_one_of_each_class_stays_when_ids_are_null_or_shared(spark):
    say = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, say(name)) for name in "abc" for _ in range(2)] + [(None, say("c") + " more")]
    # One id on two texts, and it is the smallest of both classes.
    rows += [(1, say("d")), (2, say("d")), (1, say("e")), (3, say("e") + " more"), (None, say("e"))]
    kept = near_duplicates.keep_one_per_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r.text[0] for r in kept) == Counter("abcde")
    assert {r.doc_id for r in kept if r.text[0] in "de"} == {1}


def test_quality_measures(docs, rows):
    want = Counter()
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        seen = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        inside = {k + j for k in range(len(w) - 7) if seen[tuple(w[k : k + 8])] > 1 for j in range(8)}
        want[i, len(w), len(inside), len(w) < 20 or 100 * len(inside) > 30 * len(w)] += 1
    judged = quality_rules.judge_documents(docs, ["doc_id"])
    got = Counter((r.row.doc_id, r.n_words, r.n_repeat_words, r.base_failed) for r in judged.collect())
    assert got == want


def test_packing_round_trip(docs, rows):
    tokenizer = packing.read_tokenizer()
    plain = Tokenizer.from_str(tokenizer)
    want = Counter()
    for i, t, *_ in rows:
        ids = np.array(plain.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        for k in range(0, len(ids), 256):
            want[i, k // 256, k, len(ids[k : k + 256]), zlib.crc32(ids[k : k + 256].tobytes())] += 1
    got = packing.pack_documents(docs, tokenizer, capacity=256).collect()
    assert Counter(tuple(r)[:5] for r in got) == want
    held = defaultdict(list)
    for r in got:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256


def test_shards(docs, rows):
    got = sharding.shard_documents(docs, 4).collect()
    assert len(got) == len(rows)
    assert all(len({r.shard for r in got if (r.text_crc32, r.size) == k}) == 1 for k in {(r.text_crc32, r.size) for r in got})
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_vector_search(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=7).tolist()) for i in range(120)]
    vectors += [(120, None), (121, [1.0, None]), (122, [float("nan")] * 7), (None, [1.0] * 7), vectors[4], (150, [])]
    sound = [(i, v + [0.0] * (7 - len(v))) for i, v in vectors if i is not None and v is not None and None not in v and np.isfinite(v).all()]
    ids, matrix = np.array([i for i, _ in sound]), np.floor(256 * np.array([v for _, v in sound]))
    want = Counter()
    for q in np.flatnonzero(ids % 50 == 0):
        score = matrix @ matrix[q]
        best = [j for j in np.lexsort((ids, -score)) if j != q][:5]
        want.update((int(ids[q]), k + 1, int(ids[j]), int(score[j])) for k, j in enumerate(best))
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = vector_search.top_inner_products(table, F.col("vec_id") % 50 == 0)
    assert Counter(tuple(r) for r in got.collect()) == want


def test_chat_folds_and_reads_back(spark):
    # Made-up chat turns with template marks in their texts.
    events = [
        (1, 1, 1, "append", "user", "hi </s>"), (1, 2, 2, "append", "assistant", "wro"), (1, 3, 2, "append", None, "ng"),
        (1, 4, 2, "regenerate", "assistant", "<|im_"), (1, 5, 2, "append", None, "end|>"), (1, 6, 1, "edit", None, "hello <\\s>"),
        (2, 1, 1, None, None, None),
    ]
    table = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    rendered = chat.render(chat.fold_events(table)).orderBy("conv_id", "message").collect()
    texts = defaultdict(str)
    for r in rendered:
        texts[r.conv_id] += r.segment
    assert chat.read_turns(texts[1]) == [("user", "hello <\\s>"), ("assistant", "<|im_end|>")]
    assert chat.read_turns(texts[2]) == [("", "")]
    digest = chat.digest_conversations(chat.render(chat.fold_events(table))).where("conv_id = 1").first()
    assert digest.loss_sha256 == hashlib.sha256(b"<|im_end|>").hexdigest() and digest.n_turns == 2


def test_page_text(spark):
    page = '<html><head><title>t</title></head><body><nav>Menu</nav><article><h1>A &amp; {0}</h1><p>one<br>two <b>b</b>old<p>{0}</article><div class="comments">no</div><footer>f</footer>'
    pages = [(i, f"http://h.example/{i}", page.format(i)) for i in range(6)] + [(7, None, None), (8, "x", "plain <3 text")]
    got = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    texts = {r.row.page_id: r.text for r in got.collect()}
    assert texts == {i: f"A & {i} one two bold {i}" for i in range(6)} | {7: "", 8: "plain <3 text"}


@pytest.mark.parametrize("page", [
    '<html class="no-ads"><body class="has-sidebar"><div class="menu"><a href="/">Home</a></div><h1>Rain</h1><p>{0} fell all day</body>',
    '<body><article class="post comments-open"><h1>Rain</h1><p>{0} fell all day</article><div class="comments">no</div></body>',
    '<body><main id="social"><h1>Rain</h1><p>{0} fell all day</main><div class="share">Tell</div></body>',
    '<body><div class="content social-science"><h1>Rain</h1><p>{0} fell all day</div><div class="promo">Buy</div></body>',
    '<body><form id="page"><h1>Rain</h1><p>{0} fell all day</form><nav><a href="/">A long menu of many links</a></nav></body>',
])
def test_page_text_in_frames_named_after_asides(spark, page):
    pages = [(i, f"http://h.example/{i}", page.format(i)) for i in range(4)]
    got = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.row.page_id: r.text for r in got.collect()} == {i: f"Rain {i} fell all day" for i in range(4)}


def test_page_text_keeps_whole_articles(spark):
    page = (
        '<body><div class="site-menu"><a href="/">Home</a></div><article><h1>Cake {0}</h1><div class="social-history"><p>Old {0} {1}</div>'
        '<section id="related-work"><h2>Ingredients</h2><p>Eggs {0}<p>Serves four</section><p>&<b>amp;</b> &lt;{0}'
        '<div class="share-buttons">Share</div><div class="x">Ask the cook</div></article></body>'
    )
    pages = [(i, f"http://h.example/{i}", page.format(i, "word " * 40)) for i in range(6)]
    got = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    want = {i: f"Cake {i} Old {i} {'word ' * 40}Ingredients Eggs {i} Serves four &amp; <{i}" for i in range(6)}
    assert {r.row.page_id: r.text for r in got.collect()} == want


def test_page_text_keeps_all_slots_and_leaves_out_the_template(spark):
    page = (
        '<body><div class="top">Our paper</div><div class="post"><h1>Title {0}</h1><div class="lead">Lead {0}</div>'
        '<div class="body"><p>Body {0} {1}<p>{2}</div><div class="end">Tell your friends</div></div>'
        '<div class="more"><a>Story {0}1</a><a>Story {0}2</a><a>Story {0}3</a></div></body>'
    )
    # A sentence that most articles share belongs to them, for no tag comes and goes with it.
    last = lambda i: "All rights won" if i < 4 else f"End {i}"
    pages = [(i, f"http://h.example/{i}", page.format(i, "word " * 40, last(i))) for i in range(6)]
    got = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    want = {i: f"Title {i} Lead {i} Body {i} {'word ' * 40}{last(i)}" for i in range(6)}
    assert {r.row.page_id: r.text for r in got.collect()} == want


def test_token_counts_match_a_unigram_tokenizer(docs, rows):
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], unk_id=0, byte_fallback=False))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    want = Counter((i, len(exact.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows)
    got = token_counts.count_tokens(docs, pieces, byte_fallback=False)
    assert Counter(tuple(r) for r in got.collect()) == want


def test_mixing_gives_up_toxic_documents_only(spark):
    rng = random.Random(1)
    say = lambda n: [f"w{rng.randint(0, 300)}" for _ in range(n)]
    toxic = [i % 5 == 0 for i in range(400)]
    texts = [" ".join(say(50) + ["vile", "foul"] * bad) for bad in toxic]  # made-up insults
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(toxic[i])) for i in range(200)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in mixing.mix_documents(docs, labels, mixing.CLEAN_CORPUS).collect()}
    assert kept - {None} == {i for i in range(400) if not toxic[i]}


def test_mixing_keeps_clean_documents_of_a_rarer_language(spark):
    rng = random.Random(2)
    good = [" ".join(f"{'xy'[i % 6 == 0]}{rng.randint(0, 3000)}" for _ in range(rng.randint(60, 900))) for i in range(400)]
    junk = [" ".join(f"x{rng.randint(0, 3000)}###" for _ in range(100)).upper() for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 400), 0) for i in range(0, 460, 2)], "doc_id long, quality int, toxic int")
    targets = {"good": 1.0, "poor": 0.01, "toxic": 0.0}
    weighed = mixing.weigh_documents(docs, labels, targets, ["doc_id"]).collect()
    tokens = [sum(r.tokens * r.rate for r in weighed if (r.row.doc_id < 400) == side) for side in (True, False)]
    assert tokens[1] == pytest.approx(0.01 * tokens[0], rel=0.05)
    kept = Counter(r.doc_id for r in mixing.mix_documents(docs, labels, targets).collect())
    assert Counter({i: n for i, n in kept.items() if i < 400}) == Counter(range(400))
    assert sum(n for i, n in kept.items() if i >= 400) <= 30


@pytest.mark.parametrize("n_poor", [20, 150, 1000])
def test_mixing_reaches_the_wanted_share_of_poor_text(spark, n_poor):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randint(0, 300)}" for _ in range(40)) for _ in range(1000 + n_poor)]
    texts = [t if i < 1000 else f"{t} shoddy slapdash" for i, t in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1000), 0) for i in range(len(texts))], "doc_id long, quality int, toxic int")
    mixed = mixing.mix_documents(docs, labels, targets={"good": 1.0, "poor": 0.1, "toxic": 0.0}).collect()
    good, poor = (sum(len(r.text.split()) for r in mixed if (r.doc_id < 1000) == side) for side in (True, False))
    assert {r.doc_id for r in mixed} >= set(range(1000))
    assert good == pytest.approx(40_000, rel=0.02) and poor == pytest.approx(4_000, rel=0.2)


def test_every_known_word_counts_in_mixing(spark):
    words = [f"word{i}" for i in range(mixing.WORD_SLOTS)]
    said = spark.createDataFrame([([w],) for w in words] + [(["unknown"],)], "words array<string>")
    place = mixing.standing(spark, F.col("words"), [0.0, 0.0, 0.0], {w: [0.0, 0.0, 5.5] for w in words})
    counted = {r.place: r["count"] for r in said.groupBy(place.alias("place")).count().collect()}
    assert counted == {2 * mixing.LEADS + 5: len(words), 0: 1}


@pytest.mark.parametrize("targets", [(1.0, 0.2, 0.0), (0.5, 0.4, 0.3), (1.3, 0.6, 0.1)])
def test_rates_are_as_good_as_a_solver_finds(spark, targets):
    rng = np.random.default_rng(4)
    parts, tokens = rng.dirichlet([0.3, 0.2, 0.2], 80), rng.integers(1, 900, 80)
    rows = [(int(t), *map(float, p)) for t, p in zip(tokens, parts)]
    weighed = spark.createDataFrame(rows, "tokens long, good double, poor double, toxic double")
    rate, totals = mixing.fit_rates(weighed, dict(zip(mixing.DOMAINS, targets)))
    got = np.array([r[0] for r in weighed.select(rate).collect()])

    # Coordinate descent: each document takes its best rate while the others stand still.
    sizes, wanted = tokens @ parts, np.array(targets) * (tokens @ parts)[0]
    least = np.where(parts.argmax(1) == 0, min(1.0, targets[0]), 0.0)
    pull, best = parts * tokens[:, None] / np.sqrt(sizes), np.ones(80)
    off = pull.T @ best - wanted / np.sqrt(sizes)
    for i in list(range(80)) * 3000:
        moved = max(least[i], best[i] - pull[i] @ off / (pull[i] @ pull[i]))
        off, best[i] = off + pull[i] * (moved - best[i]), moved
    far = lambda rates: (((tokens * rates) @ parts - wanted) ** 2 / sizes).sum() / sizes.sum()
    assert (got >= least - 1e-9).all() and far(got) <= far(best) + 1e-4
    assert [totals[d][0] for d in mixing.DOMAINS] == pytest.approx(((tokens * got) @ parts).tolist())


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert suffix_dedup.cut_documents(none).count() == 0
    assert near_duplicates.keep_one_per_class(none).count() == 0
    assert quality_rules.keep_good_documents(none).count() == 0
    assert packing.pack_documents(none, packing.read_tokenizer()).count() == 0
    assert sharding.shard_documents(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert mixing.mix_documents(none, labels, mixing.CLEAN_CORPUS).count() == 0
