"""Key hashing compatible with the default producer partitioner."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    lit,
    octet_length,
    sequence,
    shiftright,
    substring,
    when,
)

# The seed and the multiplier of the producers' 32-bit MurmurHash2.
_SEED = 0x9747B28C
_MULTIPLIER = 0x5BD1E995


def murmur2(data: Column) -> Column:
    """Return the 32-bit MurmurHash2 of a binary column, as a number from 0 to 2^32 - 1."""
    length = octet_length(data)

    def read_word(offset: Column) -> Column:
        hex_bytes = (
            F.hex(substring(data, offset + position, 1)) for position in (4, 3, 2, 1)
        )
        return conv(concat(*hex_bytes), 16, 10).cast("long")

    def mix_block(acc: Column, offset: Column) -> Column:
        block_hash = _multiply_uint32(acc).bitwiseXOR(
            _multiply_uint32(_xor_shift(_multiply_uint32(read_word(offset)), 24))
        )
        tail_hash = _multiply_uint32(acc.bitwiseXOR(read_word(offset)))
        return (
            when(offset + 4 <= length, block_hash)
            .when(offset < length, tail_hash)
            .otherwise(acc)
        )

    block_offsets = sequence(lit(0), length, lit(4))
    initial_hash = length.cast("long").bitwiseXOR(_SEED)
    return aggregate(
        block_offsets,
        initial_hash,
        mix_block,
        lambda acc: _xor_shift(_multiply_uint32(_xor_shift(acc, 13)), 15),
    )


def default_partition(key: Column, n_partitions: int) -> Column:
    """Return the partition that the default partitioner assigns to a key, or null for a null key."""
    return murmur2(key).bitwiseAND(0x7FFFFFFF) % n_partitions


def _multiply_uint32(value: Column) -> Column:
    return (value * _MULTIPLIER).bitwiseAND(0xFFFFFFFF)


def _xor_shift(value: Column, bits: int) -> Column:
    return value.bitwiseXOR(shiftright(value, bits))
