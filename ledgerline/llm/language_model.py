"""Score texts with a hierarchical Pitman-Yor language model.

A word is drawn from the restaurant of its context, the word before it; the end
of a text is a word too, and the context of the next text's first word.  All
contexts share the word restaurant as their parent, whose own parent is uniform
over the vocabulary.  Customers are the words counted in the training texts, and
Gibbs sampling seats them at tables.  Every sweep seats the restaurants in
parallel, given the shares of the words that the sweep before left behind.

Every distinct word is a context of its own.  Spark brings all occurrences of a
context together, those of very frequent contexts in several groups by the word
that follows, so one shuffle of the occurrences serves both learning and scoring.
The most frequent words' shares are sent to all tasks; all others are joined when
texts are scored, and take tables at their mean share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored_alone
from ledgerline.sources.tables import read_table

DISCOUNT, STRENGTH = 0.75, 1.0
FREQUENT = 80_000           # words sent to all tasks
SLICE = 500                 # texts a task splits at once
CHUNK = 2_000_000           # tokens a task counts or groups by context at once
CHUNK_BYTES = 1 << 28       # bytes of their words at most, about
CHUNK_TEXTS = 1 << 14       # texts of a chunk; their numbers and a mark fit 16 bits
PLACE = 1 << 24             # bytes of text whose tokens meet in one task, about
GROUP = 20_000              # occurrences of a frequent context that share a group, about
SWEEPS, SAMPLES = 2, 4      # sweeps before the last one; seatings averaged, after one that is thrown away
END = b"\n"                 # the end of a text as a token; no word can hold it


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all binary ``texts`` one after another, and the tokens of every text: its words and its end."""
    found = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())).fill_null(""))
    words = found.flatten()
    some = pc.greater(pc.binary_length(words), 0)   # white space at the edges leaves empty words
    return words.filter(some), np.bincount(pc.list_parent_indices(found).filter(some), minlength=len(texts)) + 1


def word_hashes(words: pa.Array) -> np.ndarray:
    """The hash of every word, and that of a text's end."""
    return np.array([xxhash.xxh64_intdigest(w) for w in [*words.view(pa.binary()).to_pylist(), END]], np.uint64).view(np.int64)


def enough(words: list[pa.Array]) -> bool:
    return sum(map(len, words)) > CHUNK or sum(w.nbytes for w in words) > CHUNK_BYTES


def word_counts(texts: DataFrame) -> DataFrame:
    """``hash`` and ``seen`` of every distinct token in the binary column ``text``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ends = [], 0

        def result():
            seen = pa.concat_arrays(words).value_counts()
            return pa.RecordBatch.from_arrays(
                [pa.array(word_hashes(seen.field(0))), pa.array(np.append(seen.field(1).to_numpy(), ends))], ["hash", "seen"])

        for batch in batches:
            for start in range(0, len(batch), SLICE):
                found, sizes = split_words(batch.column(0).slice(start, SLICE))
                words.append(found)
                ends += len(sizes)
                if enough(words):
                    yield result()
                    words, ends = [], 0
        if ends:
            yield result()

    return texts.select("text").mapInArrow(counted, "hash long, seen long").groupBy("hash").agg(F.sum("seen").alias("seen"))


def word_codes(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """A frequent word's place in the sorted ``frequent``; any other word's hash, made negative."""
    codes = hashes | np.int64(-2**63)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        codes = np.where(frequent[at] == hashes, at, codes)
    return codes


def propose_tables(customers: np.ndarray, new_table: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Tables that ``customers`` of one dish take when a new table has weight ``new_table``, and the proposal's log weight.

    Customers sit down one after another; in large restaurants two in a hundred
    at a time, as one more guest hardly changes the odds.
    """
    flat, weight = customers.ravel(), np.broadcast_to(new_table, customers.shape).ravel()
    tables, seated, odds = np.minimum(flat, 1), np.minimum(flat, 1), np.zeros(len(flat))
    waiting = np.flatnonzero(flat > 1)
    while len(waiting):
        sat, held = seated[waiting], tables[waiting]
        group = np.minimum(flat[waiting] - sat, np.maximum(1, sat // 50))
        fresh = weight[waiting]
        total = fresh + sat - DISCOUNT * held
        tables[waiting] += rng.binomial(group, fresh / total)
        odds[waiting] += group * np.log(total)
        seated[waiting] += group
        waiting = waiting[flat[waiting] > seated[waiting]]
    return tables.reshape(customers.shape), odds.reshape(customers.shape)


def seat_tables(customers: np.ndarray, new_table: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables of customers who come to an empty restaurant; see :func:`propose_tables`."""
    return propose_tables(customers, new_table, rng)[0]


def reseat(before: tuple[np.ndarray, np.ndarray], customers: np.ndarray, new_table: np.ndarray,
           rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """One Gibbs step: the customers of every dish get up and sit down again, given all other dishes.

    Sitting down one by one is not quite the distribution given all customers;
    keeping the seating ``before`` at the odds of their weights corrects it.
    """
    tables, odds = propose_tables(customers, new_table, rng)
    moved = np.log1p(-rng.random(customers.shape)) < odds - before[1]
    return np.where(moved, tables, before[0]), np.where(moved, odds, before[1])


def packed(**columns: np.ndarray) -> bytes:
    """Number columns of any lengths as one compressed value."""
    batch = pa.RecordBatch.from_pydict({k: pa.array([v], pa.list_(pa.from_numpy_dtype(v.dtype))) for k, v in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(value: bytes) -> dict[str, np.ndarray]:
    batch = pa.ipc.open_stream(value).read_next_batch()
    return {k: column.flatten().to_numpy() for k, column in zip(batch.schema.names, batch.columns, strict=True)}


def changes(*columns: np.ndarray) -> np.ndarray:
    """Places in sorted columns where a new combination of values starts."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread word codes evenly over 0 to 2**31."""
    return ((codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64)


def occurrences(texts: DataFrame, frequent, places: int) -> DataFrame:
    """The tokens of every chunk of texts, packed by the place where their contexts meet, and the chunk's ids and text lengths.

    ``texts`` has ``id``, ``text`` and ``held``.  A token's text is its number in the
    chunk, doubled, plus one if the text is held out of the training.
    """
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"place int, chunk long, tokens binary, ids array<{kind}>, sizes array<long>"

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = frequent.value
        chunks = count(TaskContext.get().partitionId() << 24)
        words, ids, sizes, held = [], [], [], []

        def result():
            found, size = pa.chunked_array(words).combine_chunks().dictionary_encode(), np.concatenate(sizes)
            words.clear()
            codes = word_codes(word_hashes(found.dictionary), hashes)
            inner = np.ones(size.sum(), bool)
            inner[np.cumsum(size) - 1] = False
            word = np.full(len(inner), len(codes) - 1, np.int32)
            word[inner] = found.indices.to_numpy()
            del found, inner
            parts = np.where(codes >= 0, seen[np.maximum(codes, 0)] // GROUP + 1, 1) if len(seen) else np.ones(len(codes), np.int64)
            spread = mixed(codes)
            before = np.roll(word, 1)
            order = np.argsort(before * np.int64(len(codes)) + word)
            text = np.repeat((np.arange(len(size)) * 2 + np.concatenate(held)).astype(np.uint16), size)[order]
            before, word = before[order], word[order]
            first = changes(before, word)
            seats = np.diff(np.append(first, len(word)))
            before, word = before[first], word[first]
            place = (spread[before] + spread[word] % parts[before]) % places
            order = np.argsort(place.astype(np.uint16) if places < 2**16 else place, kind="stable")
            text, seats = text[ranges(first[order], seats[order])], seats[order].astype(np.int32)
            place, before, word = place[order], codes[before[order]], codes[word[order]]
            starts = changes(place)
            ends, token = np.append(starts[1:], len(place)), np.append(0, np.cumsum(seats, dtype=np.int64))
            chunk, n = next(chunks), len(starts)
            for start, end in zip(starts, ends, strict=True):
                context = start + changes(before[start:end])
                value = packed(context=before[context], pairs=np.diff(np.append(context, end)).astype(np.int32), word=word[start:end],
                               seats=seats[start:end], text=text[token[start]:token[end]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([place[start]], pa.int32()), pa.array([chunk]), pa.array([value], pa.binary()),
                     pa.nulls(1, pa.list_(ids[0].type)), pa.nulls(1, pa.list_(pa.int64()))], names)
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk % places], pa.int32()), pa.array([chunk]), pa.nulls(1, pa.binary()),
                 pa.ListArray.from_arrays([0, len(size)], pa.concat_arrays(ids)), pa.array([size], pa.list_(pa.int64()))], names)
            for column in (ids, sizes, held):
                column.clear()

        for batch in batches:
            for start in range(0, len(batch), SLICE):
                name, text, out = (c.slice(start, SLICE) for c in batch.columns)
                found, size = split_words(text)
                for column, values in ((words, found), (ids, name), (sizes, size), (held, out.to_numpy(zero_copy_only=False).astype(np.int64))):
                    column.append(values)
                if enough(words) or sum(map(len, sizes)) + SLICE > CHUNK_TEXTS:
                    yield from result()
        if words:
            yield from result()

    names = ["place", "chunk", "tokens", "ids", "sizes"]
    return texts.select("id", "text", "held").mapInArrow(grouped, schema)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def meeting(tokens: DataFrame) -> DataFrame:
    """Bring the parts of each place together: its ``pairs`` of context and word, and the ``seats`` of its tokens in texts.

    The rows with a chunk's ids and text lengths pass unchanged.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, parts = [], []
        for batch in batches:
            packed_here = batch.column(2).is_valid()
            named = batch.filter(pc.invert(packed_here))
            if len(named):
                none = pa.nulls(len(named), pa.binary())
                yield pa.RecordBatch.from_arrays([none, none, *(named.column(k) for k in (1, 3, 4))], names)
            there = batch.filter(packed_here)
            chunks += there.column(1).to_pylist()
            parts += map(unpacked, there.column(2).to_pylist())
        if not parts:
            return
        kind, empty = batch.schema.field(3).type, pa.nulls(1, pa.list_(pa.int64()))
        context = np.concatenate([np.repeat(p["context"], p["pairs"]) for p in parts])
        word, seats = (np.concatenate([p[k] for p in parts]) for k in ("word", "seats"))
        number = np.int32 if len(parts) < 2**16 else np.int64
        text = np.concatenate([p["text"] + number(k * 2 * CHUNK_TEXTS) for k, p in enumerate(parts)])
        parts.clear()
        order = np.lexsort((word, context))
        text = text[ranges((np.cumsum(seats) - seats)[order], seats[order])]
        context, word = context[order], word[order]
        first = changes(context, word)
        seats = np.add.reduceat(seats[order], first, dtype=np.int64)
        context, word = context[first], word[first]
        trained = np.add.reduceat((text % 2 == 0).astype(np.int64), np.cumsum(seats) - seats)
        groups = changes(context)
        pairs = packed(context=context[groups], pairs=np.diff(np.append(groups, len(context))), word=word, customers=trained)
        where = packed(chunk=np.array(chunks), seats=seats, text=text // 2)
        yield pa.RecordBatch.from_arrays([pa.array([pairs], pa.binary()), pa.array([where], pa.binary()), pa.nulls(1, pa.int64()),
                                          pa.nulls(1, kind), empty], names)

    names = ["pairs", "seats", "chunk", "ids", "sizes"]
    ids = tokens.schema["ids"].dataType.simpleString()
    return tokens.mapInArrow(joined, f"pairs binary, seats binary, chunk long, ids {ids}, sizes array<long>")


class Pairs:
    """The pairs of context and word in some groups, with their training customers."""

    def __init__(self, batch: pa.RecordBatch):
        parts = [unpacked(value) for value in batch.column(0).to_pylist()]
        self.context, groups, self.word, self.customers = (
            np.concatenate([p[k] for p in parts]) for k in ("context", "pairs", "word", "customers"))
        self.row = np.repeat(np.arange(len(groups)), groups)


class Restaurants:
    """The size of the word restaurant, and the frequent words' parts in all restaurants.

    ``seen`` counts a frequent word's customers, ``held`` the tables of its context
    and ``share`` is its probability in the word restaurant; the last share is the
    mean of all other words.
    """

    def __init__(self, vocabulary: int, seen: np.ndarray, held: np.ndarray, share: np.ndarray):
        self.seen, self.held = np.append(seen, 0), np.append(held, 0)
        self.apart = self.seen >= GROUP
        self.share = np.append(share, max(1 - share.sum(), 1e-9) / (vocabulary - len(seen) + 1))

    def of_context(self, context: np.ndarray, frequent: np.ndarray, here: np.ndarray) -> np.ndarray:
        """A context's total: summed up ``here``, or that of all groups where a frequent context has several."""
        place = np.maximum(context, -1)
        return np.where(self.apart[place], frequent[place], here)

    def seat(self, pairs: Pairs, samples: int, rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tables by pair and by group, each seating given the one before; the first is thrown away.

        A single customer always has one table, so only larger parties are seated.
        """
        groups, alone = len(pairs.context), np.minimum(pairs.customers, 1)
        many = np.flatnonzero(pairs.customers > 1)
        customers, row, share = pairs.customers[many], pairs.row[many], self.share[np.maximum(pairs.word[many], -1)]
        least = np.bincount(pairs.row, alone, groups)
        here, seats = least, None
        for _ in range(samples + 1):
            held = self.of_context(pairs.context, self.held, here)
            new_table = share * (STRENGTH + DISCOUNT * held)[row]
            first = seats is None
            seats = propose_tables(customers, new_table, rng) if first else reseat(seats, customers, new_table, rng)
            here = least + np.bincount(row, seats[0] - 1, groups)
            if not first:
                tables = alone.copy()
                tables[many] = seats[0]
                yield tables, here

    def predict(self, pairs: Pairs, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Customers by group, and the chance of a word: ``kept`` by pair, plus ``fresh`` by group times the word's share."""
        tables, here = 0, 0
        for seats in self.seat(pairs, SAMPLES, rng):
            tables, here = tables + seats[0] / SAMPLES, here + seats[1] / SAMPLES
        customers = self.of_context(pairs.context, self.seen, np.bincount(pairs.row, pairs.customers, len(pairs.context)))
        kept = (pairs.customers - DISCOUNT * tables) / (STRENGTH + customers)[pairs.row]
        return customers, kept, (STRENGTH + DISCOUNT * self.of_context(pairs.context, self.held, here)) / (STRENGTH + customers)


def _random(sweep: int, pairs: Pairs) -> np.random.Generator:
    return np.random.default_rng([sweep, len(pairs.word), int(pairs.context[0]) % 2**62 if len(pairs.context) else 0])


def seated(pairs: DataFrame, house: Restaurants, sweep: int, every_word: bool) -> DataFrame:
    """One sweep: ``guests`` (tables with the word) and ``held`` (tables in its context) by word.

    Without ``every_word`` all infrequent words are summed up as word -1.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(house.seen)      # the last place is for infrequent words
        guests, held = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            for k in range(len(batch)):
                seats = Pairs(batch.slice(k, 1))
                (tables, here), = house.seat(seats, 1, _random(sweep, seats))
                guests += np.bincount(np.where(seats.word >= 0, seats.word, size - 1), tables, size).astype(np.int64)
                held += np.bincount(np.where(seats.context >= 0, seats.context, size - 1), here, size).astype(np.int64)
                if every_word:
                    rare = (seats.word < 0) & (tables > 0)
                    word, at = np.unique(seats.word[rare], return_inverse=True)
                    yield result(word, np.bincount(at, tables[rare], len(word)).astype(np.int64), np.zeros(len(word), np.int64))
        word = np.append(np.arange(size - 1), -1)
        some = (guests > 0) | (held > 0) & (word >= 0)
        some[-1] &= not every_word
        yield result(word[some], guests[some], held[some])

    def result(*columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "guests", "held"])

    return pairs.mapInArrow(sums, "word long, guests long, held long").groupBy("word").agg(
        F.sum("guests").alias("guests"), F.sum("held").alias("held"))


def word_restaurant(guests: DataFrame, vocabulary: int) -> DataFrame:
    """Seat the ``guests`` of every word in the word restaurant and add the word's ``share`` in it."""
    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new_word = np.float64((STRENGTH + DISCOUNT * vocabulary) / (vocabulary + 1))
            first = batch.column(0)[0].as_py() % 2**62 if len(batch) else 0
            seats = seat_tables(batch.column(1).to_numpy(), new_word, np.random.default_rng([len(batch), first]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(seats)], ["word", "guests", "held", "tables"])

    return stored_alone(guests.mapInArrow(tables, "word long, guests long, held long, tables long"), "word_restaurant")


def word_shares(words: DataFrame, vocabulary: int) -> tuple[DataFrame, float]:
    """``words`` with each word's probability ``share``, and that of a word never seen."""
    guests, tables = words.agg(F.coalesce(F.sum("guests"), F.lit(0)), F.coalesce(F.sum("tables"), F.lit(0))).first()
    new_word = (STRENGTH + DISCOUNT * tables) / (vocabulary + 1)
    share = (F.col("guests") - DISCOUNT * F.col("tables") + new_word) / (STRENGTH + guests)
    return words.withColumn("share", share), new_word / (STRENGTH + guests)


class LanguageModel:
    """A model fitted to the texts of ``texts`` (``id``, ``text``, ``held``) that are not held out."""

    def __init__(self, texts: DataFrame):
        words = stored_alone(word_counts(texts.where(~F.col("held"))), "words")
        self.vocabulary, self.tokens = words.agg(F.count("*"), F.coalesce(F.sum("seen"), F.lit(0))).first()
        top = words.orderBy(F.desc("seen"), "hash").limit(FREQUENT).toPandas().sort_values("hash")
        seen = top["seen"].to_numpy(np.int64)
        frequent = texts.sparkSession.sparkContext.broadcast((top["hash"].to_numpy(np.int64), seen))
        places = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PLACE
        self.groups = stored_alone(meeting(occurrences(texts, frequent, places).repartitionById(places, "place")), "contexts")
        self.pairs = self.groups.where("pairs IS NOT NULL").select("pairs")
        held = self.tables_at_first(len(seen))
        self.house = Restaurants(self.vocabulary, seen, held, seen / max(self.tokens, 1))
        for sweep in range(SWEEPS + 1):
            last = sweep == SWEEPS
            sums = seated(self.pairs, self.house, sweep, last)
            if last:
                self.words, self.unknown = word_shares(word_restaurant(sums, self.vocabulary), self.vocabulary)
                sums = self.words.where("word >= 0")
            found = sums.toPandas().set_index("word")
            total = found["guests"].sum()
            found = found.reindex(range(len(seen)), fill_value=0)
            share = found["share"] if last else found["guests"] / max(total, 1)
            self.house = Restaurants(self.vocabulary, seen, found["held"].to_numpy(), share.to_numpy(float))

    def tables_at_first(self, frequent: int) -> np.ndarray:
        """Tables of the frequent contexts when every word has one."""
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = np.zeros(frequent + 1, np.int64)
            for batch in batches:
                for k in range(len(batch)):
                    pairs = Pairs(batch.slice(k, 1))
                    context = pairs.context[pairs.row[pairs.customers > 0]]
                    held += np.bincount(np.where(context >= 0, context, frequent), minlength=frequent + 1)
            context = np.flatnonzero(held[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(context), pa.array(held[context])], ["context", "held"])

        tables = self.pairs.mapInArrow(counted, "context long, held long").groupBy("context").agg(F.sum("held").alias("held")).toPandas()
        return tables.set_index("context")["held"].reindex(range(frequent), fill_value=0).to_numpy()

    def token_scores(self) -> DataFrame:
        """Sums by text in arrays by chunk, and one row per infrequent word whose share is still to be joined."""
        house = self.house

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = {}
            for batch in batches:
                for k in range(len(batch)):
                    pairs, where = Pairs(batch.slice(k, 1)), unpacked(batch.column(1)[k].as_py())
                    customers, kept, fresh = house.predict(pairs, _random(SWEEPS + 1, pairs))
                    fresh, near = fresh[pairs.row], pairs.word >= 0
                    chance = np.log10(np.where(near, kept + fresh * house.share[np.maximum(pairs.word, -1)], 1))
                    pair, text = np.repeat(np.arange(len(pairs.word)), where["seats"]), where["text"]
                    size = len(where["chunk"]) * CHUNK_TEXTS
                    new = [np.bincount(text, values[pair], size).reshape(-1, CHUNK_TEXTS)
                           for values in ((customers > 0)[pairs.row], np.log10(customers + 1.0)[pairs.row], chance)]
                    for at, chunk in enumerate(where["chunk"].tolist()):
                        sums[chunk] = sums.get(chunk, 0) + np.stack([n[at] for n in new])
                    if len(sums) > CHUNK // CHUNK_TEXTS:
                        yield from summed(sums)
                        sums = {}
                    far = np.flatnonzero(~near[pair])
                    pair, none = pair[far], pa.nulls(len(far), pa.float64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(where["chunk"][text[far] // CHUNK_TEXTS] * CHUNK_TEXTS + text[far] % CHUNK_TEXTS), pa.nulls(len(far), pa.int64()),
                         none, none, pa.array(pairs.word[pair]), pa.array(kept[pair].astype(np.float32)), pa.array(fresh[pair].astype(np.float32))], fields)
            yield from summed(sums)

        def summed(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
            for chunk, (known, base, score) in sums.items():
                text = np.flatnonzero((known > 0) | (score < 0))
                none = pa.nulls(len(text), pa.float32())
                # no infrequent word has a positive number, so these rows find no share and are spread by text
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chunk * CHUNK_TEXTS + text), pa.array(known[text].astype(np.int64)), pa.array(base[text]), pa.array(score[text]),
                     pa.array(chunk * CHUNK_TEXTS + text), none, none], fields)

        fields = ["row", "n_known", "base", "score", "word", "kept", "fresh"]
        return self.groups.where("pairs IS NOT NULL").select("pairs", "seats").mapInArrow(
            scored, "row long, n_known long, base double, score double, word long, kept float, fresh float")

    def score(self) -> DataFrame:
        """Per text: ``id``, ``n_tokens``, ``n_known``, ``base_score`` (add-one unigram) and ``score`` (the model), both log10."""
        rare = self.words.where("word < 0").select("word", "share")
        chance = F.log10(F.col("kept") + F.col("fresh") * F.coalesce("share", F.lit(self.unknown)))
        sums = self.token_scores().join(rare, "word", "left").groupBy("row").agg(
            F.sum("n_known").alias("n_known"), F.sum("base").alias("base"), F.sum(F.coalesce("score", chance)).alias("score"))
        names = self.groups.where("pairs IS NULL").select("chunk", F.posexplode(F.arrays_zip("ids", "sizes"))).select(
            (F.col("chunk") * CHUNK_TEXTS + F.col("pos")).alias("row"), F.col("col.ids").alias("id"), F.col("col.sizes").alias("n_tokens"))
        spread = float(np.log10(self.tokens + self.vocabulary + 1))
        return stored_alone(names.join(sums, "row", "left").select(
            "id", "n_tokens", F.coalesce("n_known", F.lit(0)).alias("n_known"),
            (F.coalesce("base", F.lit(0.0)) - F.col("n_tokens") * spread).alias("base_score"), F.coalesce("score", F.lit(0.0)).alias("score")), "scores")


def held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def score_corpus(df: DataFrame, held: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows outside ``held`` and score all rows; see :meth:`LanguageModel.score`.

    Adds ``train_tokens``.  A null or empty text is its end token alone; repeated
    rows count each time; without training texts every word is unknown.
    """
    model = LanguageModel(df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), held.alias("held")))
    return model.score().withColumn("train_tokens", F.lit(int(model.tokens)).cast("long"))


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from six sevenths of them."""
    scored = score_corpus(read_table(spark, source_dir, "documents"), held_out(F.col("doc_id")))
    return scored.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", (-F.col("score") / F.col("n_tokens")).alias("log10_perplexity"))
