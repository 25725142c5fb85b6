"""WARC/1.1 records in Zstandard frames, following the IIPC ``.warc.zst`` format.

A file starts with a skippable frame that holds the dictionary. Each record is a separate frame,
so it can be read from its offset using only that dictionary.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import zstandard

_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_READ_BYTES = 16 * 1024
_BLANK_LINE = b"\r\n\r\n"


def format_message(start_line: str, headers: dict[str, object], body: bytes) -> bytes:
    """Serialize a message in the format shared by WARC and HTTP, omitting ``None`` headers."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers and body."""
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def format_record(headers: dict[str, object], block: bytes) -> bytes:
    return format_message(
        "WARC/1.1", {**headers, "Content-Length": len(block)}, block + _BLANK_LINE
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its headers and content block."""
    headers, body = split_headers(record)
    length = int(headers["Content-Length"])
    if not record.startswith(b"WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("A frame does not hold exactly one WARC record")
    return headers, body[:length]


def train_dictionary(records: list[bytes], size: int, level: int) -> bytes:
    """Train a dictionary of at most ``size`` bytes, repeating records if there are too few."""
    samples = records * -(-64 // len(records))
    return zstandard.train_dictionary(
        size, samples, k=1024, d=8, level=level
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    return (
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_MAGIC, len(dictionary))
        + dictionary
    )


def build_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Build a compressor whose frames include the dictionary id, content size and a checksum."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level=level, dict_data=compression_dict, write_checksum=True
    )


def read_records(file: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield each record's offset and decompressed bytes, holding one record in memory at a time."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("An archive does not start with its dictionary")
    dictionary = zstandard.ZstdCompressionDict(file.read(size))
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    buffer = b""
    while buffer := buffer or file.read(_READ_BYTES):
        offset = file.tell() - len(buffer)
        frame = decompressor.decompressobj()
        chunks = [frame.decompress(buffer)]
        while not frame.eof:
            if not (buffer := file.read(_READ_BYTES)):
                raise ValueError("An archive ends inside a record")
            chunks.append(frame.decompress(buffer))
        buffer = frame.unused_data
        yield offset, b"".join(chunks)
