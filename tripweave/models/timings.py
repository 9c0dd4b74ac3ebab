"""Bit-pack stop sequence, arrival time and departure time into one integer to reduce shuffle size.

From the least significant bit, the layout is: stop sequence, arrival as an HHMMSS integer, and the
departure's HHMMSS delta from the arrival. Values that don't fit are kept unchanged in a struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TIMING_COLUMNS = ("stop_sequence", "arrival_time", "departure_time")
_PADDED_TIME = r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_SEQUENCE_BITS = 12
_TIME_BITS = 20


def pack_timings(df: DataFrame) -> DataFrame:
    """Pack the stop sequence and times into `_timing`, falling back to the `_odd_timing` struct."""
    sequence, arrival, departure = map(F.col, _TIMING_COLUMNS)
    is_padded = arrival.rlike(_PADDED_TIME) & departure.rlike(_PADDED_TIME)
    is_packable = sequence.between(0, 2**_SEQUENCE_BITS - 1) & is_padded
    times = F.shiftleft(
        _encode_time(departure) - _encode_time(arrival), _TIME_BITS
    ) + _encode_time(arrival)
    packed = df.withColumn(
        "_timing", F.when(is_packable, F.shiftleft(times, _SEQUENCE_BITS) + sequence)
    )
    fallback = F.when(F.col("_timing").isNull(), F.struct(*_TIMING_COLUMNS))
    return packed.withColumn("_odd_timing", fallback).drop(*_TIMING_COLUMNS)


def unpack_timings(df: DataFrame) -> DataFrame:
    """Losslessly restore the columns packed by `pack_timings`."""
    times = F.shiftright("_timing", _SEQUENCE_BITS)
    arrival = times.bitwiseAND(2**_TIME_BITS - 1)
    decoded = {
        "stop_sequence": F.col("_timing").bitwiseAND(2**_SEQUENCE_BITS - 1).cast("int"),
        "arrival_time": _decode_time(arrival),
        "departure_time": _decode_time(arrival + F.shiftright(times, _TIME_BITS)),
    }
    restored = {
        name: F.coalesce(value, f"_odd_timing.{name}")
        for name, value in decoded.items()
    }
    return df.withColumns(restored).drop("_timing", "_odd_timing")


def _encode_time(time: Column) -> Column:
    return F.replace(time, F.lit(":")).try_cast("bigint")


def _decode_time(encoded_time: Column) -> Column:
    padded = (encoded_time + 1_000_000).cast("string")
    colon = F.lit(":")
    return F.concat(
        padded.substr(2, 2), colon, padded.substr(4, 2), colon, padded.substr(6, 2)
    )
