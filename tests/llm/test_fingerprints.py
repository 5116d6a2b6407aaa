import hashlib
import random

from tablecheck.llm import fingerprints as fp


def test_chunks_cover_the_text_and_resist_shifts():
    rnd = random.Random(3)
    for n in (1, 5, 40, 300, 20_000):
        text = bytes(rnd.choices(b"abcdefgh ", k=n))
        ends = fp._cuts(fp.np.frombuffer(text, fp.np.uint8))
        assert ends[-1] == n and (fp.np.diff(ends) > 0).all()
        assert (fp.np.diff(ends) < 2 * fp.GREATEST).all()
    base, other = (bytes(rnd.choices(b"abcdefgh ", k=5000)) for _ in range(2))
    shifted = b"new start " + base[:2000] + b"!" + base[2000:]
    assert fp.likeness(fp.chunk_set(base), fp.chunk_set(shifted)) > 0.95
    assert fp.likeness(fp.chunk_set(base), fp.chunk_set(other)) < 0.05
    same = fp.chunk_set(b"a" * 100_000)
    assert len(same) <= 3 and fp.likeness(same, fp.chunk_set(b"a" * 50_000)) > 0.8
    assert (fp.read(fp.written(fp.chunk_set(base))) == fp.chunk_set(base)).all()
    assert fp.likeness(fp.chunk_set(b""), fp.chunk_set(b"")) == 1
    assert fp.likeness(fp.chunk_set(b""), fp.chunk_set(b"x")) == 0


def test_every_document_meets_the_next_one(spark, monkeypatch):
    monkeypatch.setattr(fp, "RANGE_BYTES", 1500)
    rnd = random.Random(5)
    rows = [(i, "".join(rnd.choices("aé b\n", k=rnd.randrange(200)))) for i in rnd.sample(range(999), 150)]
    rows += [(2000, None), (2001, ""), (None, "last one"), (-5, "x" * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = {r.doc_id: r for r in fp.compare_neighbours(docs).collect()}
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        r = got[i]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b, c = (fp.chunk_set(t.encode()) for t in (text, edited, after))
        assert (r.fingerprint, r.edited_fingerprint) == (fp.written(a), fp.written(b))
        assert (r.near_edited, r.near_next) == (fp.likeness(a, b), fp.likeness(a, c))


def test_repeated_ids_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (1, "other")], "doc_id int, text string")
    assert fp.compare_neighbours(docs).count() == 3
    one = fp.compare_neighbours(docs.where("text = 'other'")).collect()
    assert len(one) == 1 and one[0].near_next == 1
    assert fp.compare_neighbours(docs.where("false")).count() == 0
    prints = fp.fingerprint_documents(docs).collect()
    assert len({r.fingerprint for r in prints}) == 2


def plain_chunks(text):
    """Chunks of a text, found byte by byte."""
    def gear(end):  # the last 16 bytes up to and including ``end``
        return sum(int(fp._GEAR[text[end - age]]) << age for age in range(min(16, end + 1))) % 2**32

    easy, last = [], 0
    for end in range(1, len(text) + 1):
        if gear(end - 1) & int(fp._EASY) == 0 or end - last == fp.GREATEST:
            easy.append(end)
            last = end
    easy = [e for e in easy if e < len(text)]
    chunks, start = [], 0
    while start < len(text):
        soon = [e for e in easy if start + fp.LEAST <= e < start + fp.EVEN and gear(e - 1) & int(fp._HARD) == 0]
        late = [e for e in easy if e >= start + fp.EVEN]
        end = (soon or late or [len(text)])[0]
        chunks.append(text[start:end])
        start = end
    return chunks


def test_equals_chunking_byte_by_byte():
    rnd = random.Random(11)
    for n in (1, 3, 15, 16, 17, 200, 3000):
        a, b = (bytes(rnd.choices(b"abcdefgh \xc3", k=n)) for _ in range(2))
        b = a[:n // 2] + b[n // 2:]
        ends = fp._cuts(fp.np.frombuffer(a, fp.np.uint8)).tolist()
        assert [a[s:e] for s, e in zip([0, *ends], ends)] == plain_chunks(a)
        first, second = set(plain_chunks(a)), set(plain_chunks(b))
        shared = sum(map(len, first & second)) / min(sum(map(len, first)), sum(map(len, second)))
        assert abs(fp.likeness(fp.chunk_set(a), fp.chunk_set(b)) - shared) < 1e-9
