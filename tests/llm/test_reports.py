"""Every column of the reports against plain versions, and how well packing and sharding fill."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import chat, packing, quality_rules, sharding


def test_text_measures_on_odd_texts(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab é𝒳#*$%&|<> \t\n\n\x0b\r\f  ", k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "\n\n", "a\n \na\na ", "same\nsame\nsame"]
    measured = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select(
        "n", *[c.alias(name) for name, c in quality_rules.text_measures(quality_rules.F.col("text")).items()]
    )
    for row in measured.collect():
        text = texts[row.n] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row.word_counts.words == len(words), repr(text)
        assert row.word_chars == sum(map(len, words)), repr(text)
        assert row.n_symbols == sum(text.count(c) for c in "#*$%&|<>"), repr(text)
        assert row.n_dup_lines == len(lines) - len(set(lines)), repr(text)


def test_a_host_is_judged_by_all_its_documents(spark):
    rng = random.Random(2)
    good = lambda: " ".join(f"w{rng.randint(0, 9999)}" for _ in range(30))
    # Many hosts are sound, "junk" fails nearly always, and "new" has shown one bad document only.
    rows = [(f"h{i % 20}", good() if i % 10 else "short") for i in range(400)]
    rows += [("junk", "short")] * 58 + [("junk", good()), ("junk", good())] + [("new", "short")] + [(None, good())] * 2
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "source string, text string"), ["source"]).collect()
    kept = Counter(r.row.source for r in judged if r.kept)
    failed = Counter(r.row.source for r in judged if r.base_failed)
    assert len(judged) == len(rows) and failed["junk"] == 58 and failed["new"] == 1
    assert kept == Counter(host for host, text in rows if text != "short" and host != "junk")


def test_shards_are_near_equal(spark):
    rng = random.Random(3)
    texts = [f"{i} " * int(rng.paretovariate(1.2) * 5) for i in range(6000)]
    texts += ["copy " * 40] * 900 + [None, ""]
    placed = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    loads = Counter()
    for r in placed:
        loads[r.shard] += r.size
    fair = sum(loads.values()) / 8
    # No shard can be smaller than the largest group of equal texts.
    largest = max(Counter({t: n * (len(t or "") + 8) for t, n in Counter(texts).items()}).values())
    assert len(placed) == len(texts) and len(loads) == 8
    assert max(loads.values()) <= max(1.02 * fair, largest)


@pytest.mark.parametrize("longest", [60, 300])
def test_packing_needs_few_sequences(spark, longest):
    rng = random.Random(longest)
    texts = [" ".join(["word"] * rng.randint(1, longest)) for _ in range(1500)]
    got = packing.pack_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), packing.read_tokenizer(), capacity=256
    ).collect()
    held = defaultdict(int)
    for r in got:
        held[r.sequence_id] += r.length
    # Pieces above half a sequence can't share one, whatever the packing.
    least = max(-(-sum(held.values()) // 256), sum(r.length > 128 for r in got))
    assert max(held.values()) <= 256 and len(held) <= 1.04 * least + 1


def test_conversation_digests(spark):
    rng = random.Random(5)
    # Made-up chat turns; some hold the marks of a template or its escapes.
    marks = ["</s>", "[INST]", "<|im_start|>", "<|im_end|>", "<", "\\", "|>", "\n", "é𝒳", "user", " "]
    turns = []
    for conv in range(60):
        for turn in range(rng.randint(1, 7)):
            text = None if rng.random() < 0.1 else "".join(rng.choices(marks, k=rng.randint(0, 8)))
            turns.append((conv, turn, rng.choice(["user", "assistant", "system"]), text))
    want = {}
    for conv in range(60):
        said = [(role, text or "") for c, _, role, text in turns if c == conv]
        loss = "".join(text for role, text in said if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        want[conv] = (len(said), digest("".join(f"{r}\n{t}\n" for r, t in said)), len(loss), digest(loss))
    rng.shuffle(turns)
    got = chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in got} == want
    assert all(r.formatted_chars > r.loss_chars for r in got)
