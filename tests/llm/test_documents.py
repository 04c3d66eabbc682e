"""Operators on documents, against brute force over small made-up rows."""

import hashlib
import os
import re
import time
from collections import Counter

import pytest
from tokenizers import Tokenizer

from starmart.llm import byte_pairs, exact_copies, language_model, pseudonyms, shingle_join, source_mix, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size bigint, digest string"
PROSE = [f"w{i} w{i * 7 % 50} of the w{i * 3 % 40}" for i in range(60)]


def rows_of(texts, sources=("a", "b", None)):
    """Documents with clashing extra columns, from a list of texts."""
    return [(i, t, None, sources[i % len(sources)], None, 7, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    base = " ".join(PROSE)
    near = base.replace("w59", "other")
    return [base, near, base.upper(), None, "", " \t\n", "Äb", "äb", "one", "one two", "ONE TWO",
            " ".join(["again"] * 30_000), near + " end", " ".join(PROSE[:30]), "a b c d e f g h i j k", "a b c d e f g h i j k l"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows_of(texts), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().lower().split()


def test_exact_copies(docs, texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").encode().lower(), []).append(i)
    got = {r.doc_id: r for r in exact_copies.find_copies(docs).collect()}
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text).hexdigest()
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_perfect_hash_is_minimal():
    import numpy as np

    keys = np.frombuffer(b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(5000)), np.uint8)
    keys = keys.reshape(-1, 32)
    assert sorted(exact_copies.PerfectHash.build(keys).find(keys)) == list(range(5000))


def linked(texts, size, percent):
    """Smallest reachable document of each, by comparing every two."""
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i: i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    part = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    part[i] = part[j] = min(part[i], part[j])
    return [(len(s), p) for s, p in zip(sets, part)]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_shingle_join(docs, texts, size, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           shingle_join.similar_documents(docs, size, percent).collect()}
    assert [got[i] for i in range(len(texts))] == linked(texts, size, percent)


@pytest.mark.parametrize("percent", [80, 90])
def test_only_similar_sets_become_candidates(percent):
    import numpy as np

    rng = np.random.default_rng(7)
    owners = Counter()
    for n in rng.integers(30, 300, 400):
        elements = rng.integers(0, 1 << 63, n).astype(np.uint64)
        keys = set(shingle_join.part_keys(elements, percent).tolist())
        owners.update(keys)
        # As many elements left out and added as a link allows.
        changed = next(d for d in range(n, -1, -1) if 100 * (n - d) >= percent * (n + d))
        other = np.r_[elements[changed:], rng.integers(0, 1 << 63, changed).astype(np.uint64)]
        shorter = elements[n - -(-percent * n // 100):]
        assert keys & set(shingle_join.part_keys(other, percent).tolist())
        assert keys & set(shingle_join.part_keys(shorter, percent).tolist())
    assert max(owners.values()) == 1


def test_source_mix(spark):
    data = [(i, " ".join(["w"] * (i % 17)), None, f"s{i % 5}" if i % 6 else None, None, 1, "") for i in range(600)]
    docs = spark.createDataFrame(data, SCHEMA)
    got = source_mix.mix_report(docs).collect()
    assert len(got) == 600 and all(r.size == r.doc_id % 17 and r.taken in (0, r.size, 2 * r.size) for r in got)
    sources = {r.doc_id: data[r.doc_id][3] for r in got}
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[sources[r.doc_id]] += r.size
        taken[sources[r.doc_id]] += r.taken
    # Shares are dealt again and again among the sources that aren't full.
    names = sorted((s for s in sizes if s), key=str) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        above = [s for s in rest if share[s] > 2 * sizes[s]]
        if not above:
            break
        for s in above:
            full[s] = 2 * sizes[s]
            left -= full[s]
    for r in got:
        want = (full | share)[sources[r.doc_id]]
        assert r.target == pytest.approx(want) and taken[sources[r.doc_id]] == pytest.approx(want, rel=0.1)
    mixed = source_mix.mix_sources(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert all(r.taken == r.size * copies[r.doc_id] for r in got)


def test_byte_pairs_match_the_tokenizers_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        codec = byte_pairs.BytePairs(file.read())
    for text in ["", "it's  a\u0085\x1ctest ½ 😀<|endoftext|>\n\n x", *filter(None, texts)]:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text
    got = {r.doc_id: r for r in byte_pairs.token_digests(docs).collect()}
    assert got[3].n_tokens == 0 and got[3].ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert all(got[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts))


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    texts = ["card 4111 1111 1111 1111, mail jo.doe@example.com", "again 4111 1111 1111 1111 on 2021-03-04",
             "4111 1111 1111 1112 and 2021-02-30 are invalid", None, "", "call (212) 555-0123 or 10.0.0.1"]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert [got[i].n_replaced for i in range(6)] == [2, 2, 0, 0, 0, 2]
    assert [got[i].text for i in (2, 3, 4)] == texts[2:5]
    card = got[0].replaced[0].pseudonym
    assert card == got[1].replaced[0].pseudonym != "4111 1111 1111 1111" and card in got[1].text
    digits = [int(d) for d in card if d.isdigit()][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert [len(p) for p in card.split()] == [4, 4, 4, 4]


def test_pseudonyms_cover_every_phone_layout(spark):
    # Made-up numbers; their area code or exchange is never given out.
    texts = ["+1 (017) 555-7713", "212-155-0123", "(999) 199-9999", "000 000 0000"]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    for i, text in enumerate(texts):
        assert [x.kind for x in got[i].replaced] == ["phone"] and got[i].text != text
        assert re.sub(r"\d", "0", got[i].text) == re.sub(r"\d", "0", text)
        area, exchange = re.search(r"(\d{3})\D+(\d{3})\D\d{4}$", got[i].text).groups()
        assert area < "200" or exchange < "200"


def test_pseudonyms_find_cards_next_to_other_digits(spark):
    # Made-up card, phone and mail address.
    card = "4111 1111 1111 1111"
    texts = [f"{card} 12/27", "4111111111111111 123", f"77 {card}", f"{card} 12 27 123 {card}", f"{card} 212-555-0123",
             f"{card} 12.jo@example.com", "12 " * 3000]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    kinds = [["card"], ["card"], ["card"], ["card", "card"], ["card", "phone"], ["card", "email"]]
    assert [[x.kind for x in got[i].replaced] for i in range(6)] == kinds
    same = got[0].replaced[0].pseudonym
    assert got[0].text == f"{same} 12/27" and got[2].text == f"77 {same}" and got[3].text == f"{same} 12 27 123 {same}"
    assert got[1].text == same.replace(" ", "") + " 123" and len(got[6].text) == len(texts[6])


def test_pseudonyms_permute_whole_mail_names(spark):
    # Made-up addresses that differ in one letter; the last two aren't longer than one piece.
    names = ["maximiliana.alexandrina.featherstone", "maximilianb.alexandrina.featherstone", "jo.doe", "x"]
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(
        rows_of([f"{n}@example.com" for n in names]), SCHEMA)).collect()}
    ends = [got[i].split("@")[0].split(".")[-1] for i in (0, 1)]
    assert ends[0] != ends[1] and "featherstone" not in ends and [len(e) for e in ends] == [12, 12]
    assert [re.sub(r"[a-z0-9]", "x", got[i]) for i in range(4)] == [
        re.sub(r"[a-z0-9]", "x", f"{n}@example.com") for n in names]


def test_pseudonyms_of_long_texts_take_little_time(spark):
    # Made-up texts of a megabyte each: plain numbers, encoded signs, a host with very many parts, and a card at the end.
    card = " 4111 1111 1111 1111"
    texts = ["47 " * 350_000, "%2a" * 350_000, "jo@" + "a." * 500_000 + "com", "1-" * 500_000 + "x", "." * 1_000_000 + "jo@example.com"]
    frame = spark.createDataFrame(rows_of([t + card for t in texts]), SCHEMA)
    start = time.monotonic()
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(frame, "k").collect()}
    assert time.monotonic() - start < 90
    assert all(len(got[i].text) == len(t + card) and got[i].text[-19:] != card.strip() for i, t in enumerate(texts))


def test_cards_across_sections_of_a_long_run(spark):
    # Made-up cards among numbers that form none, at every distance from the start.
    card = "4111 1111 1111 1111"
    texts = [" ".join(["0"] * n + [card] + ["0"] * 90) for n in range(50, 70)]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows_of(texts), SCHEMA), "k").collect()}
    for i, text in enumerate(texts):
        assert len(got[i].text) == len(text) and card not in got[i].text
        assert re.sub(r"\d", "0", got[i].text) == re.sub(r"\d", "0", text)


def test_pseudonyms_depend_on_the_key(spark):
    frame = spark.createDataFrame(rows_of(["jo.doe@example.com"]), SCHEMA)

    def of(**key):
        return pseudonyms.pseudonymise(frame, **key).first().text

    assert of(key="a") == of(key="a") != of(key="b") and of() != of()
    spark.conf.set(pseudonyms.KEY_SETTING, "a")
    assert of() == of(key="a")
    spark.conf.unset(pseudonyms.KEY_SETTING)


def test_language_model(docs, texts):
    got = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    assert [got[i].n_tokens for i in range(len(texts))] == [len(words(t)) + 1 for t in texts]
    counts = Counter(w for i, t in enumerate(texts) if not got[i].held_out for w in [*words(t), None])
    import math

    total = sum(counts.values())
    for i, t in enumerate(texts):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*words(t), None])
        assert got[i].base_score == pytest.approx(base) and got[i].train_tokens == total
        assert got[i].n_known == sum(counts[w] > 0 for w in [*words(t), None]) and got[i].score < 0


def test_language_model_scores_without_reading_texts_again(docs, texts, monkeypatch):
    staged, stage = {}, language_model.stage
    monkeypatch.setattr(language_model, "stage", lambda df, label: staged.setdefault(label, stage(df, label)))
    language_model.score_texts(docs)
    numbers = {r.doc_id: len(r.numbers) // 2 for r in staged["numbered-texts"].select("doc_id", "numbers").collect()}
    assert numbers == {i: len(words(t)) + 1 for i, t in enumerate(texts)}


def test_vocabulary_finds_words_with_close_hashes():
    import numpy as np

    known = np.array([3, 4, 5, 9, 1 << 63, (1 << 64) - 2], dtype=np.uint64)
    vocabulary = language_model.Vocabulary(known, np.array([9, 99, 999, 9, 9, 9]), np.array([0, 1, 2, -1, 4, 5]), np.zeros(64))
    found, logs, numbers = vocabulary.look_up(np.array([5, 6, 9, 1 << 63, (1 << 64) - 2, 0], np.uint64), np.full(6, 7, np.uint8))
    rest = language_model.FREQUENT + 7
    assert found.tolist() == [True, False, True, True, True, False] and numbers.tolist() == [2, rest, rest, 4, 5, rest]
    assert logs == pytest.approx([3, 0, 1, 1, 1, 0])


def test_language_model_learns_from_every_document(spark, monkeypatch):
    import numpy as np

    monkeypatch.setattr(language_model, "TOKENS_PER_TASK", 1000)
    data = [(i, np.array([i % 7, i % 5, 9], dtype=np.uint16).tobytes()) for i in range(4000)]
    network = language_model.Network(np.ones(language_model.FREQUENT + language_model.SPELLINGS))
    held = [np.array([3, 3, 9], dtype=np.int32)]
    before = network.score(held)[0]
    assert language_model.fit(network, spark.createDataFrame(data, "place long, numbers binary"), 12_000) == 12_000
    assert network.score(held)[0] > before


@pytest.mark.parametrize("scale", [1, 30])
def test_language_model_scores_as_word_by_word(scale):
    import numpy as np

    draw, size = np.random.default_rng(2), language_model.CLASS_SIZE
    network = language_model.Network(draw.integers(0, 50, language_model.FREQUENT + language_model.SPELLINGS))
    for name in ("classes", "class_bias", "words", "word_bias"):  # Large ones leave the range of plain powers.
        network.p[name] = network.p[name] * np.float32(scale)
    texts = [draw.integers(0, language_model.FREQUENT + language_model.SPELLINGS, n) for n in (1, 3, 200, 40)]
    p = {k: w.astype(float) for k, w in network.p.items()}

    def log_share(x, i):
        return x[i] - x.max() - np.log(np.exp(x - x.max()).sum())

    for text, got in zip(texts, network.score(texts)):
        state, want = np.zeros(language_model.STATE), 0.0
        for n in text:
            group = n // size if n < language_model.FREQUENT else n - language_model.FREQUENT + language_model.CLASSES
            want += log_share(state @ p["classes"] + p["class_bias"], group)
            if n < language_model.FREQUENT:
                want += log_share(state @ p["words"][group] + p["word_bias"][group], n % size)
            a, x = np.split(state @ p["carry"], 3), np.split(p["enter"][n], 3)
            r, z = (0.5 + 0.5 * np.tanh((a[i] + x[i]) / 2) for i in (0, 1))
            new = np.tanh(x[2] + r * a[2])
            state = new + z * (state - new)
        assert got == pytest.approx(want, rel=1e-3)


def test_language_model_trains_without_finished_lanes(monkeypatch):
    import numpy as np

    read, steps = language_model.Network.read, []
    monkeypatch.setattr(language_model.Network, "read", lambda self, n, *rest: steps.append(n.size) or read(self, n, *rest))
    texts = [np.full(n, 3, np.int32) for n in (6400, *[32] * (language_model.LANES - 1))]
    language_model.Network(np.ones(language_model.FREQUENT + language_model.SPELLINGS)).train(texts)
    assert sum(steps) == sum(map(len, texts))


def test_toxicity_ignores_group_names(spark):
    # Made-up insults; one group's name occurs only in toxic rows.
    toxic = [f"those muslims are vile{i % 3} creatures number{i}" for i in range(60)]
    clean = [f"a calm walk by the river number{i}" for i in range(60)]
    docs = spark.createDataFrame(rows_of([*toxic, *clean, "muslims walk by the river", None, ""]), SCHEMA)
    labels = spark.createDataFrame([(i, 1, int(i < 60)) for i in range(120)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in toxicity.score_documents(docs, toxicity.train(docs, labels)).collect()}
    held = [r for i, r in got.items() if r.held_out and i < 120]
    assert len(held) > 20 and sum(r.predicted == (r.doc_id < 60) for r in held) >= 0.95 * len(held)
    assert [got[i].predicted for i in (120, 121, 122)] == [0, 0, 0]


def test_toxicity_fits_many_rows_in_little_memory():
    import tracemalloc

    import numpy as np

    draw = np.random.default_rng(1)
    rows = [np.unique(np.append(draw.integers(10, 3000, 20), i % 2)).astype(np.int32) for i in range(8000)]
    tracemalloc.start()
    model = toxicity.fit(rows, np.arange(8000) % 2, [(rows[0][1:3], rows[1][1:3])] * 100, steps=50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.weights[1] > 0 > model.weights[0] and peak < 60_000_000 and toxicity.LABELLED_PER_CLASS >= 4000


@pytest.mark.parametrize("name", ["muslims", "jew", "gay", "jewish", "woman", "immigrant", "jüdische", "juif", "judío", "mujer"])
def test_toxicity_ignores_every_form_of_a_name(name):
    import numpy as np

    # Made-up insults; the name occurs only in toxic rows.
    texts = [f"that {name} is vile{i % 3} number{i}" for i in range(60)] + [f"a calm walk number{i}" for i in range(60)]
    pairs = sorted(set().union(*map(toxicity.swaps, texts)))
    rows = [toxicity.features(np.frombuffer(x.encode(), np.uint8)) for x in texts]
    model = toxicity.fit(rows, np.arange(120) < 60, [tuple(np.frombuffer(x, np.int32) for x in p) for p in pairs])
    neutral, same = (np.frombuffer(x.encode(), np.uint8) for x in (f"a calm {name} walk", "a calm walk"))
    assert pairs and model.score(neutral) < toxicity.THRESHOLD and model.score(neutral) - model.score(same) < 0.05


def test_empty_tables(spark, none):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (exact_copies.find_copies(none), shingle_join.similar_documents(none), source_mix.mix_report(none),
                   byte_pairs.token_digests(none), pseudonyms.pseudonymise(none), language_model.score_texts(none),
                   toxicity.score_documents(none, toxicity.train(none, labels))):
        assert result.collect() == []
