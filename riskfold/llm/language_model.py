"""Text scores from a hierarchical Pitman-Yor model of words, their contexts and their spelling.

A context restaurant seats every word that follows another in the training texts.  All
of them share a parent, which seats what the contexts pass on.  A word that follows another
just once always has a table of its own there, so its seat needs no sampling.  The parent's
own base distribution spells a word letter by letter, again in context restaurants that share
parents (:mod:`riskfold.llm.restaurants`).  Seatings are sampled by Gibbs sweeps, and
the probabilities they predict are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.hashing import WordHasher, grams, small_batches
from riskfold.llm.restaurants import ORDER, Spelling, letter_keys, seat, seat_contexts
from riskfold.llm.sketch import LEAST_CELLS, MOST_CELLS, CountMin, count_hashes
from riskfold.llm.storage import Scratch, Versions, stored

#: A word or letter context counts as frequent from this share of all on, so there are at most as many as its inverse.
FREQUENT = 1 / (1 << 17)
#: Pairs of words from this share of all on are looked up in every task; all others are joined.
FREQUENT_PAIR = 1 / (1 << 22)
#: A context is seated in pieces of about this share of all tokens, so that none fills a task.
PIECE = 1 / (1 << 10)
_FLUSH = 1 << 19
#: The token behind every text; no word contains white space.
_END = b"\n"
_END_HASH = -1


def _vocabulary(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """``hash``, ``word`` and ``n``, how often it occurs in training texts, of every word of any text."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in small_batches(batches, "text"):
            first, starts, ends, data = hasher.spans(batch.column("text"))
            trains = np.repeat(batch.column("trains").to_numpy(zero_copy_only=False), np.diff(first))
            _, hashes = hasher(batch.column("text"))
            kinds, at, of = np.unique(hashes, return_index=True, return_inverse=True)
            text = data.tobytes()
            words = np.array([text[a:b].lower() for a, b in zip(starts[at].tolist(), ends[at].tolist())], object)
            held.append((kinds, words, np.bincount(of, trains, len(kinds))))
            size += len(kinds)
            if size >= _FLUSH:
                yield rows(held)
                held, size = [], 0
        if held:
            yield rows(held)

    def rows(held: list[tuple]) -> pa.RecordBatch:
        hashes, words, counts = (np.concatenate(c) for c in zip(*held))
        kinds, at, of = np.unique(hashes, return_index=True, return_inverse=True)
        return pa.record_batch({"hash": kinds.view(np.int64), "word": pa.array(words[at], pa.binary()), "n": np.bincount(of, counts, len(kinds)).astype(np.int64)})

    hasher = WordHasher(lower=True)
    words = texts.mapInArrow(counted, "hash long, word binary, n long")
    ends = texts.agg(F.lit(_END_HASH).cast("long").alias("hash"), F.lit(bytearray(_END)).alias("word"), F.coalesce(F.sum(F.col("trains").cast("long")), F.lit(0)).alias("n"))
    return scratch.store(words.groupBy("hash").agg(F.first("word").alias("word"), F.sum("n").alias("n")).union(ends), "vocabulary")


def _fit_spelling(words: DataFrame, scratch: Scratch) -> Spelling:
    """Letter restaurants over all distinct training words.

    Contexts below the frequent share enter one level up, which bounds the table.
    """
    def letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = np.unique(letter_keys(batch.column("word").to_pylist())[1], return_counts=True)
            yield pa.record_batch({"key": keys, "n": counts})

    rows = scratch.store(words.select("word").mapInArrow(letters, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "letters")
    least = (rows.agg(F.sum("n")).first()[0] or 0) * FREQUENT / 8
    keys, counts = [np.zeros(0, np.int64)] * (ORDER + 1), [np.zeros(0)] * (ORDER + 1)
    for level in range(ORDER, -1, -1):
        table = rows.where(F.col("n") >= least if level else F.lit(True)).toPandas().sort_values("key")
        keys[level], counts[level] = table["key"].to_numpy(np.int64), table["n"].to_numpy(float)
        if level:
            rows = rows.where(F.col("n") < least).groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * level) - 1)).alias("key")).agg(F.sum("n").alias("n"))
    return Spelling(keys, counts)


def _in_a_row(hasher: WordHasher, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, before, token, pair) of every token: its text, the token before it and a hash of both.

    Texts end with the end token, which is also what the first word follows.
    """
    first, words = hasher(texts)
    token = np.insert(words.view(np.int64), first[1:], _END_HASH)
    line = np.concatenate([np.full(1, _END_HASH, np.int64), token])
    return np.repeat(np.arange(len(texts)), np.diff(first) + 1), line[:-1], token, grams(line.view(np.uint64), 2).view(np.int64)


def _pair_sketch(texts: DataFrame, total: int) -> CountMin:
    """Tells which pairs of tokens may occur more than once in all texts."""
    hasher, cells = WordHasher(lower=True), min(MOST_CELLS, max(LEAST_CELLS, 1 << (2 * total).bit_length()))
    return count_hashes(texts, "text", lambda column: _in_a_row(hasher, column)[3].view(np.uint64), cells)


def _repeated_pairs(training: DataFrame, sketch: Broadcast, scratch: Scratch) -> DataFrame:
    """``before``, ``token`` and ``n``, how often it occurs in training texts, of every pair of tokens that the sketch takes for repeated.

    Any other pair of a training text occurs there once and in no other text.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in small_batches(batches, "text"):
            _, before, token, pair = _in_a_row(hasher, batch.column("text"))
            often = np.flatnonzero(sketch.value.repeated(pair.view(np.uint64)))
            held.append((pair[often], before[often], token[often]))
            size += len(often)
            if size >= _FLUSH:
                yield rows(held)
                held, size = [], 0
        if held:
            yield rows(held)

    def rows(held: list[tuple]) -> pa.RecordBatch:
        pair, before, token = (np.concatenate(c) for c in zip(*held))
        _, at, n = np.unique(pair, return_index=True, return_counts=True)
        return pa.record_batch({"before": before[at], "token": token[at], "n": n})

    hasher = WordHasher(lower=True)
    return scratch.store(training.mapInArrow(counted, "before long, token long, n long").groupBy("before", "token").agg(F.sum("n").alias("n")), "pairs")


def _with_facts(rows: DataFrame, key: str, facts: DataFrame, least: float) -> DataFrame:
    """Add to ``rows`` what ``facts`` holds on the word in ``key``.

    Words that occur ``least`` times are broadcast, so their many rows stay where they are.
    """
    own = facts.withColumnRenamed("hash", key)
    often, rarely = (own.where(own["of"] >= least).drop("of"), own.where(own["of"] < least).drop("of"))
    return rows.join(F.broadcast(often), key).unionByName(rows.join(F.broadcast(often.select(key)), key, "left_anti").join(rarely, key))


def _seated(pairs: DataFrame, facts: DataFrame, total: int, discount: float, strength: float) -> DataFrame:
    """Seat all pairs in the restaurants of their contexts, with the parent as ``facts`` describe it.

    Adds ``tables``, their mean number, and ``kept``, how many customers the last seating keeps from the parent.
    """
    passed_on = float(facts.agg(F.sum("customers")).first()[0] or 1)
    known = _with_facts(pairs, "token", facts.select("hash", F.col("n").alias("of"), (F.col("customers") / passed_on).alias("chance")), total * FREQUENT)
    known = _with_facts(known, "before", facts.select("hash", F.col("n").alias("of"), "rest", F.ceil(F.col("n") / (max(total, 1) * PIECE)).alias("pieces")), total * FREQUENT)
    dealt = known.withColumn("piece", F.pmod(F.xxhash64("token"), "pieces")).repartition("before", "piece").sortWithinPartitions("before", "piece", "token")

    def seat_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= _FLUSH // 2:
                rows = pa.Table.from_batches(held).combine_chunks()
                whole = int(starts(rows)[-1])  # the last context may go on
                if whole:
                    yield seated(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
        if held:
            yield seated(pa.Table.from_batches(held))

    def starts(rows: pa.Table) -> np.ndarray:
        before, piece = rows["before"].to_numpy(), rows["piece"].to_numpy()
        return np.flatnonzero(np.concatenate([[True], (before[1:] != before[:-1]) | (piece[1:] != piece[:-1])]))

    def seated(rows: pa.Table) -> pa.RecordBatch:
        before, token, n, chance, rest, pieces = (rows[c].to_numpy() for c in ("before", "token", "n", "chance", "rest", "pieces"))
        first = starts(rows)
        random = np.random.Generator(np.random.PCG64(before[:1].view(np.uint64)))
        mean, last = seat_contexts(n, np.repeat(np.arange(len(first)), np.diff(first, append=len(n))), pieces[first], rest, chance, discount, strength, random)
        return pa.record_batch({"before": before, "token": token, "n": n, "tables": mean, "kept": n - last.astype(np.int64)})

    return dealt.mapInArrow(seat_all, "before long, token long, n long, tables double, kept long")


def _value_at(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 where the ascending ``keys`` lack it."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


def score_texts(docs: DataFrame, held_out: Column, samples: int = 3, strength: float = 1.0, context_discount: float = 0.7, rounds: int = 2,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of whole texts under a model of the texts that are not ``held_out``.

    Returns the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur
    in training texts), ``train_tokens``, ``base_score`` (log10 probability with
    add-one word counts) and ``score`` (log10 probability under the model).
    Tokens are the words, A-Z in lower case, and one end for each text; a null
    or empty text is its end only.  Words that no training text holds are one
    type in both scores: the model gives it all that it leaves to unseen words.  Rows that share an id are scored together,
    and rows without one are left out.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), (~held_out).alias("trains"), F.coalesce(text_col, F.lit("")).alias("text"))
    # the tables are about as large as the texts, so each goes once the next is complete
    of_spelling, of_seating = Scratch(docs.sparkSession), Scratch(docs.sparkSession)
    words = _vocabulary(texts, of_spelling)
    facts = words.agg(F.sum("n"), F.count(F.when(F.col("n") > 0, 1)), F.count(F.when(F.col("n") == 1, 1)), F.count(F.when(F.col("n") == 2, 1))).first()
    total, distinct, once, twice = (int(x or 0) for x in facts)
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    spelling = context.broadcast(_fit_spelling(words.where("n > 0"), of_spelling))
    training = texts.where("trains").select("text")
    sketch = context.broadcast(_pair_sketch(texts, total))
    pairs = _repeated_pairs(training, sketch, of_seating)

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, keys = letter_keys(batch.column("word").to_pylist())
            yield pa.record_batch({"hash": batch.column("hash"), "n": batch.column("n"), "spelling": np.bincount(word, spelling.value.log_chance(keys), batch.num_rows)})

    spellings = of_seating.store(words.mapInArrow(spelled, "hash long, n long, spelling double"), "spellings")
    of_spelling.discard()

    def facts(seated: DataFrame) -> DataFrame:
        """Of each word: ``customers`` it has in the parent restaurant; as a context, its ``tables`` for ``pairs`` and the ``rest``, who sit alone."""
        none = F.lit(0).cast("long")
        sums = (seated.select(F.col("token").alias("hash"), "kept", none.alias("seats"), F.lit(0.0).alias("tables"))
                .union(seated.select("before", none, "n", "tables")).groupBy("hash").agg(*(F.sum(c).alias(c) for c in ("kept", "seats", "tables"))))
        known = spellings.join(sums, "hash", "left").fillna(0, ["kept", "seats", "tables"])
        return of_words.store(known.select("hash", "n", "spelling", (F.col("n") - F.col("kept")).alias("customers"), (F.col("n") - F.col("seats")).alias("rest"), "tables"))

    of_words, seatings_of_pairs = Versions("facts"), Versions("seated")
    known = facts(pairs.select("*", F.lit(1.0).alias("tables"), (F.col("n") - 1).alias("kept")))
    for _ in range(rounds):  # contexts and their parent in turn
        seated = seatings_of_pairs.store(_seated(pairs, known, total, context_discount, strength))
        known = facts(seated)
    of_seating.discard()
    passed_on = int(known.agg(F.sum("customers")).first()[0] or 0)
    seatings: list[float] = []  # tables in the word restaurant after each sweep

    def tables(batch: pa.RecordBatch, sweep: int, seated: float) -> np.ndarray:
        n, chance = batch.column("customers").to_numpy().astype(float), np.exp(batch.column("spelling").to_numpy())
        start = int(batch.column("hash").to_numpy()[:1].view(np.uint64)[0])  # the same rows are seated the same way again
        return seat(n, (strength + discount * seated) * chance, discount, np.random.Generator(np.random.PCG64([sweep, start])))

    def swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"tables": [float(tables(batch, len(seatings), before).sum())]})

    before = float(distinct)
    for _ in range(samples):
        before = known.mapInArrow(swept, "tables double").agg(F.sum("tables")).first()[0] or 0.0
        seatings.append(before)

    spelled_known = known.where("n > 0").agg(F.sum(F.exp("spelling"))).first()[0] or 0.0
    unseen = np.mean([strength + discount * t for t in seatings]) / (strength + passed_on) * max(1e-12, 1 - spelled_known)

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, customers, rest, seats = (batch.column(c).to_numpy() for c in ("n", "customers", "rest", "tables"))
            chance, mean = np.exp(batch.column("spelling").to_numpy()), 0.0
            for sweep, seated in enumerate(seatings):
                own = tables(batch, sweep, seatings[sweep - 1] if sweep else float(distinct))
                mean = mean + (customers - discount * own + (strength + discount * seated) * chance) / (strength + passed_on) / len(seatings)
            back = (strength + context_discount * (seats + rest)) / (strength + n)
            yield pa.record_batch({"hash": batch.column("hash"), "n": n, "value": np.log10(np.where(n > 0, mean, unseen)), "back": np.log10(back)})

    values = stored(known.mapInArrow(valued, "hash long, n long, value double, back double"), "values")
    of_words.discard()
    # what a context adds for a word that it seats, on top of its way back to the parent
    of = F.col("n").alias("of")
    paired = _with_facts(_with_facts(seated.drop("kept"), "token", values.select("hash", of, "value"), total * FREQUENT),
                         "before", values.select("hash", of, F.col("n").alias("entered"), "back"), total * FREQUENT)

    def gained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, token, n, seats, value, entered, back = (batch.column(c).to_numpy() for c in ("before", "token", "n", "tables", "value", "entered", "back"))
            pair = grams(np.column_stack([before, token]).ravel().view(np.uint64), 2)[::2].view(np.int64)
            yield pa.record_batch({"hash": pair, "n": n, "value": np.log10(1 + (n - context_discount * seats) / (strength + entered) / 10 ** (back + value))})

    gains = stored(paired.mapInArrow(gained, "hash long, n long, value double"), "gains")
    seatings_of_pairs.discard()
    # at most 1 / FREQUENT words are frequent, whatever the corpus
    top = values.where((F.col("n") >= total * FREQUENT) & (F.col("n") > 0) | (F.col("hash") == _END_HASH)).toPandas().sort_values("hash")
    frequent = context.broadcast(tuple(top[c].to_numpy() for c in ("hash", "n", "value", "back")))
    top_pairs = gains.where(F.col("n") >= total * FREQUENT_PAIR).select("hash", "value").toPandas().sort_values("hash")
    frequent_pairs = context.broadcast(tuple(top_pairs[c].to_numpy() for c in ("hash", "value")))
    base = lambda n: np.log10((n + 1) / (total + distinct + 1))
    hasher = WordHasher(lower=True)

    def places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the frequent words are listed, and which words are frequent."""
        hashes = frequent.value[0]
        at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
        return at, hashes[at] == words

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums over frequent words and pairs for each text, and a row for each rarer word or pair in it.

        The row of a rare word tells the weight of a frequent word before it and
        the chance of one behind it, if the pair occurs only here.
        """
        _, counts, scores, backs = frequent.value
        often, more = frequent_pairs.value
        for batch in small_batches(batches, "text"):
            size, trains = batch.num_rows, batch.column("trains").to_numpy(zero_copy_only=False)
            text, before, words, pairs = _in_a_row(hasher, batch.column("text"))
            (at, hit), (from_, led) = places(words), places(before)
            known = np.isin(pairs, often)
            gains = np.bincount(text[known], _value_at(often, more, pairs[known]), size)
            repeated = sketch.value.repeated(pairs.view(np.uint64))
            once = trains[text] & ~repeated  # the pair has its only customer here
            weight, chance = np.where(led & once, (strength + counts[from_]) * 10 ** backs[from_], np.nan), np.where(hit & once, 10 ** scores[at], np.nan)
            both = hit & led & once
            gains += np.bincount(text[both], np.log10(1 + (1 - context_discount) / weight[both] / chance[both]), size)
            behind = np.append(chance[1:], np.nan)
            behind[np.flatnonzero(np.diff(text))] = np.nan  # the next token belongs to another text
            add = lambda values: np.bincount(text[hit], values[at[hit]], size)
            rare, rare_pairs = np.flatnonzero(~hit), np.flatnonzero(repeated & ~known)
            first = np.searchsorted(text, np.arange(size))
            # every token but for its place is also one that another follows, so its way back counts with it
            sums = pa.StructArray.from_arrays([~trains, np.bincount(text, minlength=size), add((counts > 0).astype(float)).astype(np.int64),
                                               add(base(counts)), add(scores + backs) + gains], ["held_out", "n_tokens", "n_known", "base_score", "score"])
            others, none = len(rare) + len(rare_pairs), lambda n: np.full(n, np.nan)
            yield pa.record_batch({
                "id": pa.concat_arrays([batch.column("id"), batch.column("id").take(pa.array(np.concatenate([text[rare], text[rare_pairs]])))]),
                "kind": np.repeat(np.arange(3, dtype=np.int8), [size, len(rare), len(rare_pairs)]), "hash": np.concatenate([words[first], words[rare], pairs[rare_pairs]]),
                "weight": pa.array(np.concatenate([none(size), weight[rare], none(len(rare_pairs))]), from_pandas=True),
                "chance": pa.array(np.concatenate([none(size), behind[rare], none(len(rare_pairs))]), from_pandas=True),
                "sums": pa.concat_arrays([sums, pa.nulls(others, sums.type)])})

    def both_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of two rare words that occur only here."""
        for batch in small_batches(batches, "text"):
            text, before, words, pairs = _in_a_row(hasher, batch.column("text"))
            rare = np.flatnonzero(~places(words)[1] & ~places(before)[1])
            rare = rare[~sketch.value.repeated(pairs[rare].view(np.uint64))]
            yield pa.record_batch({"id": batch.column("id").take(pa.array(text[rare])), "before": before[rare], "token": words[rare]})

    id_type = texts.schema["id"].dataType.simpleString()
    events = texts.mapInArrow(looked_up, f"id {id_type}, kind byte, hash long, weight double, chance double, "
                                         "sums struct<held_out: boolean, n_tokens: bigint, n_known: bigint, base_score: double, score: double>")
    kind = lambda k: F.lit(k).cast("byte").alias("kind")
    # the weight of a context is that of all its tables and its strength; what a lone customer adds depends on it and the word's chance
    weight, chance = ((strength + F.col("n")) * F.pow(F.lit(10.0), "back")).alias("own_weight"), F.pow(F.lit(10.0), "value").alias("own_chance")
    gain = lambda weight, chance: F.log10(1 + (1 - context_discount) / F.col(weight) / F.col(chance))
    rarer = values.where(F.col("n") < total * FREQUENT)
    apart = (texts.where("trains").mapInArrow(both_rare, f"id {id_type}, before long, token long")
             .join(rarer.select(F.col("hash").alias("before"), weight), "before").join(rarer.select(F.col("hash").alias("token"), chance), "token")
             .groupBy("id").agg(F.sum(gain("own_weight", "own_chance")).alias("score")))
    word_values = values.select("hash", kind(1), "n", (F.col("value") + F.col("back")).alias("value"), weight, chance)
    pair_values = gains.select("hash", kind(2), "n", "value", F.lit(None).cast("double"), F.lit(None).cast("double"))
    joined = events.join(word_values.union(pair_values), ["hash", "kind"], "left")
    of_word = lambda value: F.when(F.col("kind") == 1, value)
    total_of = lambda name, more: F.sum(F.coalesce(F.col(f"sums.{name}"), more, F.lit(0))).alias(name)
    scored = joined.groupBy("id").agg(
        F.max("sums.held_out").alias("held_out"), F.sum("sums.n_tokens").alias("n_tokens"), total_of("n_known", of_word((F.col("n") > 0).cast("long"))),
        F.lit(total).cast("long").alias("train_tokens"), total_of("base_score", of_word(F.log10((F.col("n") + 1) / F.lit(float(total + distinct + 1))))),
        total_of("score", F.col("value") + F.coalesce(gain("weight", "own_chance"), F.lit(0.0)) + F.coalesce(gain("own_weight", "chance"), F.lit(0.0))))
    return (scored.join(apart.withColumnRenamed("score", "apart"), "id", "left")
            .withColumn("score", F.col("score") + F.coalesce("apart", F.lit(0.0))).drop("apart").withColumnRenamed("id", id_col))
