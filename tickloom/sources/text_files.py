"""Read lines from a text file, or a byte range of one, with the same semantics as Spark's text reader."""

import os
from codecs import BOM_UTF8
from collections.abc import Iterator

import pyarrow as pa

_CHUNK_BYTES = 2**16
_STREAM_CODECS = {
    ".gz": "gzip",
    ".gzip": "gzip",
    ".deflate": "gzip",
    ".bz2": "bz2",
    ".zst": "zstd",
    ".zstd": "zstd",
}
# Header of an LZ4 frame with independent blocks and no checksums.
_LZ4_FRAME_HEADER = bytes.fromhex("04224d18607073")

COMPRESSED_SUFFIXES = (*_STREAM_CODECS, ".lz4", ".snappy")


def read_split_lines(path: str, start: int, end: int | None) -> Iterator[bytes]:
    """Yield the lines that begin in the byte range ``(start, end]``, without line terminators.

    The first split also includes the line at byte 0.
    """
    lines = _iter_lines(_read_chunks(path, start))
    first_line = next(lines, b"")
    position = start + len(first_line)
    if start == 0 and (first_line := first_line.removeprefix(BOM_UTF8)):
        yield first_line.rstrip(b"\r\n")
    for line in lines:
        if end is not None and position > end:
            return
        position += len(line)
        yield line.rstrip(b"\r\n")


def _iter_lines(chunks: Iterator[bytes]) -> Iterator[bytes]:
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if b"\n" in chunk or b"\r" in chunk:
            *lines, remainder = b"".join(buffer).splitlines(keepends=True)
            yield from lines
            buffer = [remainder]
    yield from b"".join(buffer).splitlines(keepends=True)


def _read_chunks(path: str, start: int) -> Iterator[bytes]:
    suffix = os.path.splitext(path)[1].lower()
    with open(path, "rb") as file:
        file.seek(start)
        if suffix in (".lz4", ".snappy"):
            # Hadoop block format: the uncompressed block size, followed by length-prefixed compressed chunks.
            while header := file.read(4):
                remaining_bytes = int.from_bytes(header)
                while remaining_bytes > 0:
                    if not (compressed := file.read(int.from_bytes(file.read(4)))):
                        raise EOFError(f"{path} ends within a block")
                    chunk = (
                        _decompress_lz4(compressed)
                        if suffix == ".lz4"
                        else _decompress_snappy(compressed)
                    )
                    remaining_bytes -= len(chunk)
                    yield chunk
        else:
            stream = (
                pa.input_stream(file, _STREAM_CODECS[suffix])
                if suffix in _STREAM_CODECS
                else file
            )
            while chunk := stream.read(_CHUNK_BYTES):
                yield chunk


def _decompress_lz4(compressed: bytes) -> bytes:
    frame = (
        _LZ4_FRAME_HEADER
        + len(compressed).to_bytes(4, "little")
        + compressed
        + bytes(4)
    )
    return pa.input_stream(pa.py_buffer(frame), "lz4").read()


def _decompress_snappy(compressed: bytes) -> bytes:
    uncompressed_size = 0
    for index, byte in enumerate(compressed):
        uncompressed_size |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            break
    return pa.decompress(compressed, uncompressed_size, "snappy", asbytes=True)
