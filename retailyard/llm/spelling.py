"""Words of a corpus grouped with their misspellings.

Two words are near if one edit, a letter put in, left out or replaced, turns one
into the other.  A rare word is taken for a variant of its most frequent near
word.

Near words agree in the first or in the last half of their letters.  The
vocabulary is therefore dealt out twice, by first halves and, spelled backwards,
by last halves, and each group is a stretch of a sorted list.  The search walks
down all its words together: words that share a prefix share the rows of the edit
matrix for it, of which three cells around the diagonal are enough, and a
stretch whose prefix is already more than one edit away is skipped whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailyard.llm.tables import portions, stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 5
LEAST_OCCURRENCES = 3
#: How many times as frequent the right spelling must be.
FORM_RATIO = 2
TASK_WORDS = 50_000
#: Words looked up at a time, so that the open stretches fit in memory.
SEARCH_WORDS = 10_000


def count_words(docs: DataFrame, letters: int = LEAST_LETTERS, occurrences: int = LEAST_OCCURRENCES) -> DataFrame:
    """``word`` and ``n``, its number in all texts, for words with enough letters and occurrences.

    Words are runs of Latin letters, with A to Z in lower case.  Null texts have
    none, repeated rows count repeatedly, and other columns are ignored.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for part in portions(batch):
                for text in part.column("text").drop_null().to_pylist():
                    seen.update(LETTERS.findall(text.lower().decode()))
            words = [w for w in seen if len(w) >= letters]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([seen[w] for w in words], pa.int64())], ["word", "n"])

    # Lower case of bytes leaves all but A to Z alone.
    return (docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(work, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences))


def near_pairs(words: np.ndarray, shorter: int, shared: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words and their near words, if both start with the same ``shared`` letters.

    ``words`` are distinct, sorted, and have ``shorter`` letters or one more;
    pairs of two longer words are left out.
    """
    letters = words.astype(f"U{shorter + 1}").view(np.uint32).reshape(len(words), shorter + 1)
    size = np.where(letters[:, shorter] == 0, shorter, shorter + 1)
    differ = letters[1:] != letters[:-1]
    # Letters that a word has in common with the one before it.
    common = np.concatenate([[-1], differ.argmax(axis=1)])
    groups = np.flatnonzero(common < shared)
    padded = np.pad(letters, ((0, 0), (0, 2)))
    for at in range(0, len(words), SEARCH_WORDS):
        word = np.arange(at, min(at + SEARCH_WORDS, len(words)))
        group = np.searchsorted(groups, word, "right") - 1
        first, last = groups[group], np.append(groups, len(words))[group + 1]
        # Edits between the prefix and the word's first letters: one fewer, as many, one more.
        left, mid, right = (np.full(len(word), edits, np.int8) for edits in (1, 0, 1))
        for depth in range(shared, shorter + 1):
            starts = np.append(np.flatnonzero(common <= depth), len(words))
            begin, end = np.searchsorted(starts, first), np.searchsorted(starts, last)
            source = np.repeat(np.arange(len(word)), end - begin)
            child = np.arange(len(source)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin) + begin[source]
            word, first, last = word[source], starts[child], starts[child + 1]
            letter, own = letters[first, depth], padded[word]
            new_left = np.minimum(left[source] + (own[:, depth - 1] != letter if depth else 1), mid[source] + 1)
            new_mid = np.minimum(np.minimum(mid[source] + (own[:, depth] != letter), right[source] + 1), new_left + 1)
            new_right = np.minimum(right[source] + (own[:, depth + 1] != letter), new_mid + 1)
            left, mid, right = (x.astype(np.int8) for x in (new_left, new_mid, new_right))
            going = (np.minimum(np.minimum(left, mid), right) <= 1) & (letter != 0)
            if depth == shorter:
                going &= size[word] == shorter
            word, first, last, left, mid, right = (x[going] for x in (word, first, last, left, mid, right))
            if depth >= shorter - 1:
                whole = size[first] == depth + 1
                edits = np.where(size[word] == depth, left, np.where(size[word] == depth + 1, mid, right))
                found = whole & (edits == 1)
                yield word[found], first[found]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``nearest`` (``n`` and ``word``) of every word that has a near word.

    ``words`` has distinct words in ``word`` and their numbers in ``n``.  The
    nearest is the most frequent near word, of equals the first in the order of
    code points.  A task holds at once the words that share half their letters
    and have one length or one letter more.
    """
    def search(rows: list[pa.RecordBatch], shorter: int, backwards: bool) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        keys, n = table.column("spelled").to_numpy(), table.column("n").to_numpy()
        words = np.array([k[::-1] for k in keys] if backwards else keys, dtype=f"U{shorter + 1}")
        half = shorter // 2
        pairs = []
        for a, b in near_pairs(np.array(keys, dtype=f"U{shorter + 1}"), shorter, half):
            if backwards:   # those that share the first half too are found there
                other = words[a].astype(f"U{half}") != words[b].astype(f"U{half}") if half else np.zeros(len(a), bool)
                a, b = a[other], b[other]
            pairs.append((a, b))
        a, b = (np.concatenate(x) for x in zip(*pairs))
        place = np.empty(len(words), np.int64)
        place[np.argsort(words, kind="stable")] = np.arange(len(words))
        order = np.lexsort((place[b], -n[b], a))
        a, b = a[order], b[order]
        found, first, counts = np.unique(a, return_index=True, return_counts=True)
        best = b[first]
        return pa.RecordBatch.from_arrays(
            [pa.array(words[found].tolist(), pa.string()), pa.array(counts, pa.int64()), pa.array(n[best], pa.int64()),
             pa.array(words[best].tolist(), pa.string())], ["word", "n_near", "n", "near"])

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, last = 0, None
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("shorter", "backwards", "half"))))
            starts = [i for i, (a, b) in enumerate(zip([last, *keys], keys)) if a != b]
            for begin, end in zip([0, *starts], [*starts, len(keys)]):
                key = keys[begin] if begin < len(keys) else None
                if held and key != last and (size >= TASK_WORDS or key[:2] != last[:2]):
                    yield search(held, *last[:2])
                    held, size = [], 0
                if end > begin:
                    held.append(batch.slice(begin, end - begin))
                    size, last = size + end - begin, key
        if held:
            yield search(held, *last[:2])

    length = F.length("word")
    spelled = (words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
               .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards")).where("shorter > 0")
               .withColumn("spelled", F.expr("if(backwards, reverse(word), word)"))
               .withColumn("half", F.expr("substring(spelled, 1, shorter div 2)")))
    tasks = -(-4 * words.count() // TASK_WORDS) or 1
    found = (spelled.select("shorter", "backwards", "half", "spelled", "n")
             .repartition(tasks, "shorter", "backwards", "half").sortWithinPartitions("shorter", "backwards", "spelled")
             .mapInArrow(work, "word string, n_near long, n long, near string"))
    best = F.min_by(F.struct("n", F.col("near").alias("word")), F.struct(-F.col("n"), F.col("near")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("nearest"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it, for rows with ``word`` and ``form``.

    A form has at least twice the occurrences of its word, so no chain is longer
    than a count has bits, and each step doubles the length that is covered.
    """
    chains = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    for _ in range(6):
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(chains.join(further, "root", "left"), "spelling-roots")
        chains = longer.select("word", F.coalesce("further", "root").alias("root"))
        if longer.where("further is not null").isEmpty():
            break
    return chains


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of the corpus with the word that it probably misspells.

    Returns ``word``, ``n`` (occurrences), ``n_near`` (near words), ``form``
    (the most frequent near word, if at least ``FORM_RATIO`` times as frequent,
    else null), ``form_n`` (its occurrences) and ``root`` (reached from form to
    form; the word itself if it has none).
    """
    words = stored(count_words(docs), "spelling-words")
    near = stored(near_words(words), "spelling-near")
    form = F.when(F.col("nearest.n") >= FORM_RATIO * F.col("n"), F.col("nearest"))
    judged = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form["word"].alias("form"), form["n"].alias("form_n")),
        "spelling-forms")
    last = roots(judged.where("form is not null"))
    return judged.join(last, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
