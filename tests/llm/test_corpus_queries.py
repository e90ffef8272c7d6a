"""The corpus jobs and the pipeline on a small folder of documents, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lexnest.llm import queries

SPACE = re.compile(r"[ \t\n\v\f\r]+")
# An invented credential, in a form that no service uses.
SECRET = "token = abcDEF123456"


def words_of(text):
    return [w for w in SPACE.split(text or "") if w]


def prose(n, seed):
    rng = random.Random(seed)
    common = ["the", "of", "and", "to", "in"]
    return " ".join(rng.choice(common) if rng.random() < 0.3 else "".join(rng.choices("abdeilnorst", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(300, 0), prose(60, 1)
    made = {0: base, 1: base, 2: base + " end", 3: None, 4: "", 5: " \n", 6: "short", 7: f"{prose(80, 2)} {SECRET}; {prose(20, 3)} é" + "ab12" * 8}
    made |= {i: f"{prose(70, i)}\n{passage}\n{prose(50, 100 + i)}" for i in (8, 9)}
    return made | {i: prose(60 + 40 * i, i) for i in range(10, 30)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 5 == 0 else "ab"[i % 2], None if t is None else len(t)) for i, t in texts.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    table.repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def answers(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_the_mix_counts_words_and_meets_its_targets(spark, folder, texts):
    found = answers(queries.mixed_documents(spark, folder))
    assert {i: r["size"] for i, r in found.items()} == {i: len(words_of(t)) for i, t in texts.items()}
    taken, targets = Counter(), {}
    for i, row in found.items():
        source = None if i % 5 == 0 else "ab"[i % 2]
        taken[source] += row["taken"]
        targets[source] = (row["target"], row["source_size"])
        assert row["taken"] <= 2 * row["size"]
    total = sum(size for _, size in targets.values())
    assert sum(target for target, _ in targets.values()) == pytest.approx(1.5 * total)
    assert all(target <= 2 * size + 1e-6 for target, size in targets.values())
    longest = max(len(words_of(t)) for t in texts.values())
    assert all(abs(taken[source] - target) <= longest for source, (target, _) in targets.items())


def test_secrets_are_counted_by_kind_with_their_places(spark, folder, texts):
    found = answers(queries.document_secrets(spark, folder))
    assert set(found) == set(texts)
    text = texts[7]
    start, run = text.index(SECRET), text.index("ab12")
    base = f"assign:{start}:{start + len(SECRET)},hex:{run}:{len(text)}"
    row = found[7]
    assert (row["n_assign"], row["n_access"], row["n_hex"]) == (1, 0, 1)
    assert row["base_sha256"] == sha256(base.encode()).hexdigest() and set(base.split(",")) <= set(row["spans"].split(","))
    assert tuple(found[3])[1:] == (0, 0, 0, sha256(b"").hexdigest(), "")


def test_packed_pieces_hold_every_token_once(spark, folder, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in queries.packed_documents(spark, folder).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    for i, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        at = 0
        for piece in sorted(pieces[i], key=lambda p: p["start"]):
            own = ids[at : at + piece["length"]]
            assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (at, len(ids), crc32(own.tobytes()))
            at += piece["length"]
        assert at == len(ids)
    for rows in sequences.values():
        rows.sort(key=lambda p: p["offset"])
        ends = np.cumsum([p["length"] for p in rows])
        assert [p["offset"] for p in rows] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_repeated_passages_are_cut_from_all_documents(spark, folder, texts):
    places = defaultdict(list)
    spoken = {i: words_of(t) for i, t in texts.items()}
    for i, words in spoken.items():
        for k in range(len(words) - 34):
            places[tuple(words[k : k + 35])].append((i, k))
    gone = {(i, k + j) for starts in places.values() if len(starts) > 1 for i, k in starts for j in range(35)}
    for i, row in answers(queries.documents_without_repeats(spark, folder)).items():
        kept = [w for k, w in enumerate(spoken[i]) if (i, k) not in gone]
        assert (row["n_words"], row["n_removed"]) == (len(spoken[i]), len(spoken[i]) - len(kept))
        assert row["kept_sha256"] == sha256(" ".join(kept).encode()).hexdigest()


def test_languages_and_quality_cover_every_document(spark, folder, texts):
    for i, row in answers(queries.document_languages(spark, folder)).items():
        assert row["held_out"] == (crc32(str(i).encode()) % 3 == 1) and 0 <= row["score"] <= 1
        assert row["lang_pred"] == ("en" if re.search("[a-z]", texts[i] or "") else "und")
    kept = {i for i, row in answers(queries.document_quality(spark, folder)).items() if row["kept"]}
    assert kept == set(texts) - {3, 4, 5, 6}


def test_copies_share_a_component(spark, folder, texts):
    for query in (queries.near_duplicate_documents, queries.similar_ngram_documents):
        assert {i: r["component_id"] for i, r in answers(query(spark, folder)).items()} == {i: 0 if i < 3 else i for i in texts}


def test_the_pipeline_keeps_clean_documents_and_masks_secrets(spark, folder, texts, monkeypatch):
    seen = {}
    watched = []
    for name, stage in corpus_pipeline.STAGES:

        def watch(spark, docs, sf_dir, name=name, stage=stage):
            seen[name] = docs
            return stage(spark, docs, sf_dir)

        watched.append((name, watch))
    monkeypatch.setattr(corpus_pipeline, "STAGES", watched)
    packed = corpus_pipeline.run(spark, folder)
    assert {name: docs.columns for name, docs in seen.items()} == dict.fromkeys(seen, seen["quality_rules"].columns)
    ids = {name: {r["doc_id"] for r in docs.select("doc_id").collect()} for name, docs in seen.items()}
    assert ids["near_duplicates"] == set(texts) - {3, 4, 5, 6}
    assert ids["secrets"] == ids["mixing"] == ids["near_duplicates"] - {1, 2}
    masked = {r["doc_id"]: r for r in seen["mixing"].collect()}
    assert "abcDEF123456" not in masked[7]["text"] and masked[7]["n_chars"] == len(masked[7]["text"])
    assert all(masked[i]["text"] == texts[i] for i in masked if i != 7)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == ids["packing"] <= ids["mixing"]


def test_the_pipeline_takes_an_empty_table(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
