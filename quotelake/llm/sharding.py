"""Deal rows into equally large shards in uniformly random order.

Rows fall into blocks. A hypergeometric matrix says exactly how many rows of each
block go to each shard, as if all rows had been shuffled at once. Each block is
permuted on its own and cut accordingly; each shard's rows are exchanged and
permuted again. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType
from pyspark.sql.window import Window

from quotelake.session import shuffle_tasks

#: Blocks for each shuffle task; several even out what a task gets.
BLOCKS_PER_TASK = 4


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each block sends to each shard, drawn as a uniform shuffle would deal them.

    Shard sizes differ by one row at most. Row i sums to ``block_rows[i]``.
    """
    random = np.random.default_rng(seed)
    total = sum(block_rows)
    left = np.array([total // shards + (shard < total % shards) for shard in range(shards)])
    matrix = np.zeros((len(block_rows), shards), np.int64)
    for at, rows in enumerate(block_rows):
        remaining = int(left.sum())
        for shard in range(shards):  # one hypergeometric draw for each shard, given what is left
            if rows and left[shard]:
                remaining -= int(left[shard])
                matrix[at, shard] = taken = draw(random, int(left[shard]), remaining, rows)
                rows -= taken
            else:
                remaining -= int(left[shard])
        left -= matrix[at]
    return matrix


def draw(random: np.random.Generator, good: int, bad: int, rows: int) -> int:
    """A hypergeometric draw of any size: how many of ``rows`` rows taken are good.

    Inverts the distribution. Neighbouring probabilities have a simple ratio, so all follow
    from the most likely number's. Those left out are too small to count in double precision.
    """
    total = good + bad
    likeliest = (good + 1) * (rows + 1) // (total + 2)
    spread = (rows * (good / total) * (bad / total) * (total - rows) / max(1, total - 1)) ** 0.5
    reach = int(12 * spread) + 60
    low, high = max(0, rows - bad, likeliest - reach), min(good, rows, likeliest + reach)
    up, down = np.arange(likeliest, high, dtype=float), np.arange(likeliest, low, -1, dtype=float)
    above = np.cumprod((good - up) * (rows - up) / ((up + 1) * (bad - rows + up + 1)))
    below = np.cumprod(down * (bad - rows + down) / ((good - down + 1) * (rows - down + 1)))
    sums = np.cumsum(np.concatenate([below[::-1], [1.0], above]))
    return low + int(np.searchsorted(sums, random.random() * sums[-1]))


def deal(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    The result depends on the rows' contents, ``shards``, ``seed`` and the number of
    shuffle partitions, not on the order or place of the rows, so a lost executor's
    tasks redo the same work. Equal rows are interchangeable. Columns with these names are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    hashable = [F.col(f"`{f.name}`") for f in rows.schema if not isinstance(f.dataType, MapType | VariantType)]
    blocks = BLOCKS_PER_TASK * shuffle_tasks(spark)
    keyed = rows.withColumn("_order", F.xxhash64(F.lit(seed), *hashable))
    keyed = keyed.withColumn("_block", F.pmod(F.col("_order"), F.lit(blocks)).cast("int"))
    counts = dict(keyed.groupBy("_block").count().collect())  # one number for each block
    block_rows = [counts.get(block, 0) for block in range(blocks)]
    matrix = communication_matrix(block_rows, shards, seed)

    # A cell is a shard's share of several neighbouring blocks; cells keep the second permutation's groups small.
    cells = -(-blocks // shards)
    cell_of = np.arange(blocks) * cells // blocks
    sizes = np.stack([matrix[cell_of == cell].sum(0) for cell in range(cells)])
    first_slot = np.cumsum(sizes, 0) - sizes
    plan = spark.createDataFrame(
        [(block, np.cumsum(matrix[block]).tolist(), int(cell_of[block]), first_slot[cell_of[block]].tolist())
         for block in range(blocks)], "_block int, _ends array<long>, _cell int, _first array<long>")

    within = Window.partitionBy("_block").orderBy("_order", *hashable[:1])
    dealt = (keyed.withColumn("_rank", F.row_number().over(within)).join(F.broadcast(plan), "_block")
             .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_rank"))))
             .withColumn("_again", F.xxhash64(F.lit(seed + 1), "_order")))
    anew = Window.partitionBy("shard", "_cell").orderBy("_again", "_order")
    return (dealt.withColumn("slot", F.col("_first")[F.col("shard")] + F.row_number().over(anew) - 1)
            .drop("_order", "_block", "_ends", "_cell", "_first", "_rank", "_again"))
