"""An incremental UTF-8 decoder for token streams that split multi-byte characters."""

_CONTINUATION = range(0x80, 0xC0)

# The decoder state after each lead byte. A state lists the valid ranges for the remaining bytes.
# The narrower ranges reject overlong encodings, surrogates and code points above U+10FFFF.
_AFTER_LEAD = {
    **{lead: (_CONTINUATION,) for lead in range(0xC2, 0xE0)},
    **{lead: (_CONTINUATION,) * 2 for lead in range(0xE1, 0xF0)},
    **{lead: (_CONTINUATION,) * 3 for lead in range(0xF1, 0xF4)},
    0xE0: (range(0xA0, 0xC0), _CONTINUATION),
    0xED: (range(0x80, 0xA0), _CONTINUATION),
    0xF0: (range(0x90, 0xC0), _CONTINUATION, _CONTINUATION),
    0xF4: (range(0x80, 0x90), _CONTINUATION, _CONTINUATION),
}


class Utf8StreamDecoder:
    """Emits each character when its last byte arrives, and U+FFFD for each invalid sequence."""

    def __init__(self):
        self._unfinished = b""

    def feed(self, chunk: bytes) -> str:
        """Decode a chunk and return the characters it completes.

        Only the last three bytes can belong to an incomplete character, so only those go through
        the state machine. All earlier bytes are decoded in bulk.
        """
        data = self._unfinished + chunk
        expected_ranges, char_start = (), len(data)
        for pos in range(max(len(data) - 3, 0), len(data)):
            if expected_ranges and data[pos] in expected_ranges[0]:
                expected_ranges = expected_ranges[1:]
            else:
                expected_ranges = _AFTER_LEAD.get(data[pos], ())
                char_start = pos
        consumed = char_start if expected_ranges else len(data)
        self._unfinished = data[consumed:]
        return data[:consumed].decode(errors="replace")

    def close(self) -> str:
        """Return U+FFFD if the stream ends mid-character, otherwise an empty string."""
        pending, self._unfinished = self._unfinished, b""
        return "\ufffd" if pending else ""
