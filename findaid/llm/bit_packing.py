"""Pack fixed-width integers into a contiguous little-endian bit stream.

Value `i` starts at bit `i * width`. A group of eight values always fills exactly `width` bytes, so values at the same
position in each group have the same shift, and each position is vectorized across all groups.
"""

import numpy as np

MAX_WIDTH = 32


def width_for(vocabulary_size: int) -> int:
    """Return the minimum bit width that holds every id below `vocabulary_size`."""
    width = max(1, (vocabulary_size - 1).bit_length())
    if width > MAX_WIDTH:
        raise ValueError(f"Ids can have at most {MAX_WIDTH} bits.")
    return width


def pack(values: np.ndarray, width: int) -> bytes:
    """Pack values into `ceil(len(values) * width / 8)` bytes. Raises ValueError if a value doesn't fit."""
    if len(values) and (values.min() < 0 or int(values.max()) >> width):
        raise ValueError(f"An id doesn't fit in {width} bits.")
    groups = np.pad(values.astype(np.uint64), (0, -len(values) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), width), np.uint8)
    for position in range(8):
        first_byte, shift = divmod(position * width, 8)
        shifted = groups[:, position] << np.uint64(shift)
        for byte in range((shift + width + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> np.uint64(8 * byte)).astype(
                np.uint8
            )
    return packed.tobytes()[: (len(values) * width + 7) // 8]


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the values at indices `[start, stop)`, reading only the groups that contain them."""
    stream = np.frombuffer(packed, np.uint8)[
        start // 8 * width : (stop + 7) // 8 * width
    ]
    groups = np.pad(stream, (0, -len(stream) % width)).reshape(-1, width)
    values = np.empty((len(groups), 8), np.uint32)
    for position in range(8):
        first_byte, shift = divmod(position * width, 8)
        bits = np.zeros(len(groups), np.uint64)
        for byte in range((shift + width + 7) // 8):
            bits |= groups[:, first_byte + byte].astype(np.uint64) << np.uint64(
                8 * byte
            )
        values[:, position] = (bits >> np.uint64(shift)) & np.uint64(2**width - 1)
    return values.ravel()[start % 8 :][: stop - start]
