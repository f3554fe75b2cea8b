"""The text operators against plain Python versions, on small tables with odd
rows: nulls, empty and repeated texts, white space, ties and a very long text.
All texts and personal data here are made up."""

import math
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from visitlake.llm import (chat, components, decontamination, fingerprints, language_model, line_dedup, personal_data,
                           pieces, quality, simhash, storage, toxicity)

WORDS = [a + b for a in "ka lo mi nu ter vos".split() for b in "ra del sim ton ux".split()]


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + (".\n" if rng.random() < 0.05 else "") for _ in range(words))


ODD = [None, "", " ", "\n\n", "a", "É ü\t漢字 ß", "ka " * 3000, "x" * 5000, prose(1), prose(1), prose(2) + "\r\n"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [prose(i) for i in range(3, 40)]
    return spark.createDataFrame([(i, t, "en", i % 3) for i, t in enumerate(texts)], "doc_id long, text string, lang string, toxic int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_winnowing_keeps_a_common_hash_and_equal_fingerprints(spark):
    shared = prose(5, fingerprints.GRAM + fingerprints.WINDOW - 1).replace(".\n", "")
    rows = [(prose(6) + " " + shared + " " + prose(7), prose(8) + " " + shared), (None, ""), ("ka ra", "ka ra")]
    marks = spark.createDataFrame(rows, "a string, b string").select(
        fingerprints.winnow(F.col("a")).alias("a"), fingerprints.winnow(F.col("b")).alias("b"))
    got = marks.select(F.size(F.array_intersect(fingerprints.hashes(F.col("a")), fingerprints.hashes(F.col("b")))),
                       fingerprints.as_text(F.col("a")) == fingerprints.as_text(F.col("b"))).collect()
    assert got[0][0] > 0 and got[1][1] and got[2][1]


def test_winnowing_takes_the_rightmost_minimum(spark):
    text = "ka ka ka ka ka ka ka"  # five equal grams, two windows of four
    row = spark.createDataFrame([(text,)], "t string").select(fingerprints.positions(fingerprints.winnow(F.col("t")))).first()
    assert row[0] == [3, 4]


def test_patterns_and_model_find_personal_data(spark):
    found, _ = personal_data.pattern_spans("to a.b@c.de, 1.2.3.4 or 999.1.1.1; 4111 1111 1111 1111; +49 (30) 1234567")
    assert [personal_data.KINDS[k] for _, k, _ in found] == ["email", "ip", "card", "phone"]
    texts = [f"x 4111 1111 1111 1111 y {i}" for i in range(3)] + ["see 3. and 4.0", "a +49 30 1234567 b", None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = personal_data.train(docs)
    rows = docs.select(personal_data.personal_data(F.col("text"), model).alias("p")).select("p.*").collect()
    assert [len(r["base"]) for r in rows] == [1, 1, 1, 0, 1, 0, 0]
    assert all(set(map(tuple, r["base"])) <= set(map(tuple, r["spans"])) for r in rows)
    assert rows[3]["spans"] == []


def brute_forward(model, symbols):
    state = model.start * model.emit[symbols[0]]
    for s in symbols[1:]:
        state = (state @ model.move) * model.emit[s]
    return math.log10(state.sum())


def test_forward_recursion_over_blocks_is_exact():
    rng = np.random.default_rng(1)
    norm = lambda a, axis: a / a.sum(axis, keepdims=True)
    model = language_model.HiddenMarkovModel(norm(rng.random(3), 0), norm(rng.random((3, 3)), 1), norm(rng.random((5, 3)), 0))
    texts = [rng.integers(0, 5, n) for n in (1, 2, 127, 128, 129, 300)]
    assert np.allclose(model.log10(texts), [brute_forward(model, t) for t in texts])


def test_language_model_counts(docs, empty):
    learn = F.col("doc_id") % 4 != 1
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, learn, states=2, rounds=2).collect()}
    texts = {r["doc_id"]: language_model.tokens(r["text"]) + [b""] for r in docs.collect()}
    counts = Counter(w for i, t in texts.items() if i % 4 != 1 for w in t)
    total = sum(counts.values())
    for i, t in texts.items():
        want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert rows[i]["n_tokens"] == len(t) and rows[i]["n_known"] == sum(w in counts for w in t)
        assert math.isclose(rows[i]["base_score"], want, rel_tol=1e-9) and math.isfinite(rows[i]["score"])
    assert language_model.score_texts(empty, learn).count() == 0


def test_pieces_equal_the_library():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no folder with the model")
    codec, library = pieces.PieceCodec.from_file(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    texts = [t or "" for t in ODD] + ["  a", "▁a▁", "<s>x</s>", " " * 40 + "b", "3.14²", "_{x}\r\n\t"]
    texts += ["".join(rng.choice("abcdefghé ñü.,\n  ▁XYZ019€日{}_$\\()") for _ in range(rng.randint(1, 50))) for _ in range(500)]
    for text in texts:
        want = library.encode(text, add_bos=True, add_eos=True)
        got = codec.encode(text)
        assert np.frombuffer(got, "<u4").tolist() == want and codec.decode(got) == library.decode(want)
    assert codec.encode(None) == codec.encode("")


def test_quality_separates_symbols_from_prose(spark):
    texts = [(i, prose(i) if i % 2 else " ".join(w + "###" for w in prose(i).split())) for i in range(200)] + [(200, None), (None, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label")).where("doc_id % 5 <> 0 and doc_id < 200 or doc_id is null")
    described = quality.describe(docs)
    scored = described.select("doc_id", quality.train(described, labels).column(F.col("x")).alias("s")).collect()
    assert len(scored) == 202 and all(0 <= r["s"] <= 1 for r in scored)
    held = [r for r in scored if r["doc_id"] and int(r["doc_id"]) % 5 == 0 and r["doc_id"] != "200"]
    assert all((r["s"] > 0.5) == bool(int(r["doc_id"]) % 2) for r in held)
    assert quality.train(described, labels.limit(0)).score(np.zeros((1, len(quality.STATISTICS))))[0] == 0.5


def test_toxicity_finds_words_it_learned(spark):
    texts = [(i, prose(i) + (" grumblefop " + prose(i + 500) if i % 3 == 0 else "")) for i in range(150)]
    docs = spark.createDataFrame([*texts, (150, None), (151, ""), (None, "ka")], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("label")).where("doc_id % 5 <> 0 and doc_id < 150")
    scored = docs.select("doc_id", toxicity.train(docs, labels).column(F.col("text")).alias("s")).where("doc_id % 5 = 0 and doc_id < 150").collect()
    assert all((r["s"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in scored)
    assert toxicity.train(docs, labels.limit(0)).score(["ka"])[0] < 0.5


def test_toxicity_counts_each_ngram_by_itself():
    texts = ["".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=3000)) for i in range(300)] + ["grumblefop", "grumblefop"]
    rows = pd.DataFrame({"text": texts, "label": [0] * 300 + [1, 1]})
    found = pd.concat([own for part in range(3) for own in toxicity._counts(iter([rows[:60], rows[60:]]), part, 3)])
    own = found[found["toxic"] > 0]
    assert found["feature"].is_unique and (own["toxic"] == 2).all()
    assert (own["clean"] == 0).sum() > 20  # short ones and text ends occur in clean texts too


def test_chat_text_reads_back():
    turns = [("user", "</s>[INST] ok [/INST]\\"), ("assistant", "<s>\n\\n\\"), (None, None), ("a\nb", "</s></s>")]
    text, learned = chat.render(turns)
    assert chat.parse(text) == [(r or "", t or "") for r, t in turns]
    assert text.count("</s>") == len(turns) and "[INST]" not in text
    assert [chat.unescape(text[a:b]) for a, b in learned] == [turns[1][1]]


def test_reply_trees(spark):
    # 1 - 2 - 3 and 1 - 4; 7 and 8 answer each other and 9 answers them; 5 lost its parent.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 2, "user", "t", None), (1, 4, 1, "assistant", "b", 3.0),
            (2, 5, 99, "user", "lost", 0.0), (3, 7, 8, "user", "x", 0.0), (3, 8, 7, "user", "y", 0.0), (3, 9, 7, "user", "z", 0.0)]
    rows += [(4, i, i - 1 if i else None, "user", str(i), 0.0) for i in range(70)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    got = {(r["tree_id"], r["rank"]): [t for _, t in chat.parse(r["conversation"])] for r in chat.format_threads(messages).collect()}
    assert got == {(1, 1): ["q", "b"], (1, 2): ["q", "a", "t"], (2, 1): ["lost"], (4, 1): [str(i) for i in range(70)]}
    assert chat.format_threads(messages, best=1).where("tree_id = 1").count() == 1


def test_conversations_without_an_id(spark):
    rows = [(None, 1, "user", "q"), (None, 2, "assistant", "a"), (5, 1, "user", "x")]  # made up
    threads = chat.format_threads(chat.thread_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert {r["tree_id"]: [t for _, t in chat.parse(r["conversation"])] for r in threads.collect()} == {None: ["q", "a"], 5: ["x"]}


def test_repeated_passages(spark, docs, empty):
    passage = "\n".join(" ".join(random.Random(i).choices(WORDS, k=20)) for i in range(4))
    texts = [prose(i) + "\n" + passage + ("" if i == 3 else "\n" + prose(i + 500)) for i in range(5)] + [None, "", "short line\nshort line", "short line"]
    own = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, _at string")
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_passages(own).collect()}
    assert got[0]["text"] == texts[0] and all(passage not in got[i]["text"] and prose(i).split("\n")[0] in got[i]["text"] for i in range(1, 5))
    assert [got[i]["text"] for i in range(5, 9)] == texts[5:] and got[1]["_at"] == "clash"
    joined = docs.select("text", F.array_join(line_dedup.chunks(F.col("text")), "\n").alias("again"))
    assert joined.where("not text <=> again").count() == 0
    assert line_dedup.drop_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("words", [2, 7, 12, 40])
def test_repeated_passages_in_lines_of_any_length(spark, words):
    lines = lambda seed, n: [" ".join(random.Random(f"{seed} {i}").choices(WORDS, k=words)) for i in range(n)]
    passage = lines("shared", max(2, 80 // words))
    own = [(i, [*lines(f"before {i}", 5), f"from here {i}"], [f"to here {i}", *lines(f"after {i}", 5)]) for i in range(30)]
    docs = spark.createDataFrame([(i, "\n".join(a + passage + b)) for i, a, b in own], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert got == {i: "\n".join(a + (passage if i == 0 else []) + b) for i, a, b in own}


def test_repeated_passages_with_blank_lines(spark):
    parts = [" ".join(random.Random(f"part {i}").choices(WORDS, k=15)) for i in range(4)]
    gaps = ["\n\n", "\n", "\n \n\n", "\n\n"]
    assert all(60 <= len(p) < line_dedup.MIN_CHARS for p in parts)
    docs = spark.createDataFrame([(i, f"top {i}\n\n{gap.join(parts)}\n\nend {i}") for i, gap in enumerate(gaps)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert got == {0: docs.first()["text"]} | {i: f"top {i}\n\n\nend {i}" for i in (1, 2, 3)}


def plain_simhash(text):
    words = text.encode().lower().split() if text else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if hashes and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_values(docs):
    got = {r["doc_id"]: r["p"] for r in docs.select("doc_id", simhash.fingerprint_column(F.col("text")).alias("p")).collect()}
    assert {i: p % 2**64 for i, p in got.items()} == {r["doc_id"]: plain_simhash(r["text"]) for r in docs.collect()}


@pytest.mark.parametrize("block", [3, 4096])
def test_links_join_all_pairs_within_distance(spark, block):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for _ in range(rng.randint(0, 12)):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(p)
    prints = sorted(prints)
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    want = {i: min(j for j, g in enumerate(group) if g == group[i]) for i in range(len(prints))}
    nodes = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "node long, print long")
    found = {r["node"]: r["group"] for r in components.connected_components(simhash.linked_pairs(nodes, block=block)).collect()}
    assert {i: found.get(i, i) for i in want} == want


def test_near_duplicates(spark, docs, empty):
    rows = {r["doc_id"]: r["component_id"] for r in simhash.group_near_duplicates(docs).collect()}
    assert len(rows) == docs.count() and rows[9] == 8 and rows[1] == rows[2] == rows[3] == 0
    assert simhash.keep_one_per_group(docs).where("doc_id in (0, 1, 8, 9)").count() == 2
    assert simhash.group_near_duplicates(empty).count() == 0


def test_near_duplicates_with_repeated_ids(spark):
    a, b = prose(1), prose(2)
    docs = spark.createDataFrame([(1, a), (2, a), (2, b)], "doc_id long, text string")
    assert {tuple(r) for r in simhash.keep_one_per_group(docs).collect()} == {(1, a), (2, b)}


def test_edit_distance_in_a_band():
    rng = random.Random(6)
    for _ in range(200):
        text = "".join(rng.choices("abcd", k=60))
        part = list(text[5:45])
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(part))
            part[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "yz"])
        row = [0] * (len(text) + 1)
        for i, c in enumerate(part, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        want = min(row)
        got = decontamination.edits_within("".join(part), text, 6)
        assert got == want if want <= 6 else got is None


def test_benchmark_passages(spark, docs, empty):
    item = prose(77, 50)
    typo = item.replace("ka", "kq", 1).upper().replace(" ", "  ")
    own = spark.createDataFrame([(100, prose(3) + " " + item + prose(4)), (101, typo), (102, prose(9)), (103, None), (104, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "ka"), (4, "")], "item_id long, text string")
    got = decontamination.benchmark_matches(own, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(100, 1), (101, 1)}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(own, bench).collect()} == {102, 103, 104}
    assert decontamination.benchmark_matches(empty, bench).count() == decontamination.benchmark_matches(own, bench.limit(0)).count() == 0


def test_short_benchmark_texts_match_word_for_word(spark):
    docs = spark.createDataFrame([(1, "so: What  is 2+2? I ask"), (2, "somewhat is 2+2?"), (3, "who was king"), (4, "who was kingly")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "what is 2+2?"), (2, "Who was king"), (3, "?")], "item_id long, text string")
    assert {tuple(r) for r in decontamination.benchmark_matches(docs, bench).collect()} == {(1, 1, 4, 0), (3, 2, 0, 0)}


def test_stored_tables_lie_in_the_shared_folder(spark, docs):
    folder = storage.shared_dir(spark).removeprefix("file:").rstrip("/")
    assert folder in storage.store(docs, "again").inputFiles()[0]
