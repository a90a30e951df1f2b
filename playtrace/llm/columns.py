"""Column expressions over whole texts whose cost stays close to linear in the text's length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is what ASCII white space separates.
WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row.

    An expression that is used inside an array function is otherwise computed again for every
    element, and the optimizer may move a named column there too.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column, data_type: str = "long") -> Column:
    return F.aggregate(
        numbers, F.lit(0).cast(data_type), lambda so_far, number: so_far + number
    )


def offsets(lengths: Column) -> Column:
    """For each length, the sum of those before it.

    Appending to an array copies it, so the sums are built in blocks of about the square root of
    their number.
    """

    def running(numbers: Column, start: Column) -> Column:
        sums = F.aggregate(
            numbers,
            F.array(start),
            lambda sums, number: F.concat(
                sums, F.array(F.element_at(sums, -1) + number)
            ),
        )
        return F.slice(sums, 1, F.size(numbers))

    def in_blocks(numbers: Column) -> Column:
        side = F.sqrt(F.size(numbers)).cast("int") + 1
        return F.transform(
            F.sequence(F.lit(0), side - 1),
            lambda block: F.slice(numbers, block * side + 1, side),
        )

    def summed(blocks: Column) -> Column:
        starts = running(
            F.transform(blocks, lambda block: total(block)), F.lit(0).cast("long")
        )
        return F.flatten(F.zip_with(blocks, starts, running))

    return let(let(lengths, in_blocks), summed)


def sliding_windows(
    words: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """``combine`` of every ``width`` consecutive words; nothing if there are fewer words."""

    def slide(bound: Column) -> Column:
        places = F.array_repeat(F.lit(0), F.size(bound) - (width - 1))
        return F.transform(
            places,
            lambda _, at: combine(*(F.get(bound, at + step) for step in range(width))),
        )

    return let(words, slide)


def with_substrings(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """``body(excerpt)``, where ``excerpt(start, end)`` is the text between two code-point offsets.

    ``substring`` walks a text from its beginning on every call. With four bytes per code point, an
    excerpt costs only its own length.
    """

    def over(encoded: Column) -> Column:
        def excerpt(start: Column, end: Column) -> Column:
            part = encoded.substr(
                (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")
            )
            # The decoder swallows one leading mark, which must not be the excerpt's own.
            return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), part), "UTF-32")

        return body(excerpt)

    return let(F.encode(text, "UTF-32"), over)
