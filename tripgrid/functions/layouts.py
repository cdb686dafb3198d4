"""Feature layouts that select cells from a variable-length path to form a fixed-length feature vector."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripgrid.functions.measures import floor_div


class WindowSegment(NamedTuple):
    """A slice of `size` path cells, starting `offset` from its window's anchor and placed at feature index `pos`.

    A path of even length has two midpoints. Setting `lean` to 1 anchors the window at the later one.
    """

    window_name: str
    offset: int
    size: int
    pos: int
    lean: int


def window_anchor(
    window_name: Column, path_length: Column, lean: Column | int
) -> Column:
    """Return the path index that a window's offsets are relative to: the start, the midpoint, or one past the end."""
    return (
        F.when(window_name == "front", 0)
        .when(window_name == "middle", floor_div(path_length - 1 + lean, 2))
        .otherwise(path_length)
    )


@dataclass(frozen=True)
class FeatureLayout:
    """Sizes of the windows at a path's start, midpoint and end; 0 disables a window.

    With midpoint c and q = max(middle // 2 - 1, 0), the middle window holds cells c-q to c and then the q cells
    that end at c+1, so sizes of 6 or more duplicate some cells. `centered` takes exactly `middle` consecutive cells
    from index (path length - middle) // 2 instead.
    """

    front: int = 3
    middle: int = 0
    back: int = 0
    centered: bool = False

    def __post_init__(self) -> None:
        if min(self.front, self.middle, self.back) < 0:
            raise ValueError(f"window sizes must not be negative: {self}")

    @property
    def min_length(self) -> int:
        """The minimum path length required to extract features."""
        return self.front + self.middle + self.back

    @property
    def leaks_destination(self) -> bool:
        """Whether the layout causes target leakage: a back window ends with the destination cell."""
        return self.back > 0

    @property
    def needs_finished_trip(self) -> bool:
        """Whether the layout uses the midpoint or the end, which are unknown while a trip is in progress."""
        return self.middle > 0 or self.back > 0

    @property
    def stretches(self) -> list[WindowSegment]:
        if self.centered or not self.middle:
            middle = [(-(self.middle // 2), self.middle)]
        else:
            half_width = max(self.middle // 2 - 1, 0)
            middle = [(-half_width, half_width + 1), (2 - half_width, half_width)]
        spans = [
            ("front", 0, self.front),
            *(("middle", *span) for span in middle),
            ("back", -self.back, self.back),
        ]
        lean = int(self.centered and self.middle % 2 == 0)
        segments: list[WindowSegment] = []
        for name, offset, size in spans:
            if size:
                segments.append(
                    WindowSegment(
                        name,
                        offset,
                        size,
                        sum(segment.size for segment in segments),
                        lean,
                    )
                )
        return segments

    @property
    def n_features(self) -> int:
        return sum(segment.size for segment in self.stretches)

    def cut(self, path: Column) -> Column:
        """Extract the features from a path array. Return an empty array if the path is too short."""
        length = F.size(path)
        empty_array = F.slice(path, 1, 0)
        windows = [
            F.slice(
                path,
                (window_anchor(F.lit(name), length, lean) + offset + 1).cast("int"),
                size,
            )
            for name, offset, size, _, lean in self.stretches
        ]
        return F.when(
            length >= self.min_length, F.concat(empty_array, *windows)
        ).otherwise(empty_array)
