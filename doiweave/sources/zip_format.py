"""Parse a ZIP archive's central directory once, then decompress each member from its own byte range.

Everything here operates on prefetched bytes, so a storage error cannot be mistaken for a corrupt archive: it fails
the task, which Spark then retries.
"""

import io
import lzma
import struct
import zipfile
import zlib
from contextlib import suppress

import pyarrow as pa

# Enough trailing bytes to hold the end-of-central-directory records, even with a maximum-length comment.
TAIL_BYTES = 65 << 10

_CODEC_FIELDS = ["flag_bits", "compress_type", "compress_size", "file_size", "CRC"]

# The member metadata that tasks need. ``name`` is null for members that are verified but not emitted.
MEMBER_TYPE = pa.struct(
    {"name": pa.string(), "stored_name": pa.binary()}
    | dict.fromkeys(["start", "stop", *_CODEC_FIELDS], pa.int64())
)

_LOCAL_HEADER_FORMAT = "<4s22xHH"
_LOCAL_SIGNATURE = b"PK\x03\x04"
_ENCRYPTED_OR_PATCHED_FLAGS = 0x61
_UTF8_NAME_FLAG = 0x800

# Exceptions that ``zipfile`` and its codecs raise for corrupt or unsupported archives.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    RuntimeError,
    ValueError,
    OSError,
)


class _TailReader:
    """A file-like object backed by only the last bytes of a file. ``earliest`` tracks the lowest offset read."""

    def __init__(self, tail: bytes, length: int) -> None:
        self._tail = tail
        self._start = length - len(tail)
        self._length = length
        self._position = 0
        self.earliest = length

    def tell(self) -> int:
        return self._position

    def seek(self, offset: int, whence: int = 0) -> None:
        if (position := offset + (0, self._position, self._length)[whence]) < 0:
            raise OSError("Before the start of the archive.")
        self._position = min(position, self._length)

    def read(self, count: int = -1) -> bytes:
        start = self._position
        stop = self._length if count < 0 else min(self._position + count, self._length)
        self.earliest, self._position = min(self.earliest, start), stop
        if start < self._start:
            return bytes(min(stop - start, TAIL_BYTES))
        return self._tail[start - self._start : stop - self._start]


def find_directory_start(tail: bytes, length: int) -> int:
    """Return the lowest offset needed to read an archive's central directory, given its last ``TAIL_BYTES``."""
    reader = _TailReader(tail, length)
    with suppress(*CORRUPT_ARCHIVE_ERRORS):
        zipfile.ZipFile(reader)
    return reader.earliest


def _decode_member_name(info: zipfile.ZipInfo) -> str:
    """Decode a member's name. Many tools write UTF-8 without setting the flag, which ``zipfile`` reads as CP437."""
    if info.flag_bits & _UTF8_NAME_FLAG:
        return info.filename
    try:
        return info.filename.encode("cp437").decode("utf-8")
    except UnicodeError:
        return info.filename


def _is_contained_file(name: str) -> bool:
    """Return whether a member is a file with a relative path and no ``..`` traversal."""
    segments = name.split("/")
    return bool(segments[0] and segments[-1]) and ".." not in segments


def read_directory(tail: bytes, length: int) -> list[dict]:
    """Return the members sorted by offset. For duplicate names, only the last directory entry keeps its ``name``.

    ``tail`` is the end of an archive of ``length`` bytes, starting at or before :func:`find_directory_start`.
    """
    archive = zipfile.ZipFile(_TailReader(tail, length))
    last_info_by_name = {_decode_member_name(info): info for info in archive.infolist()}
    name_by_info = {
        info: name
        for name, info in last_info_by_name.items()
        if _is_contained_file(name)
    }
    infos = sorted(archive.infolist(), key=lambda info: info.header_offset)
    offsets = [info.header_offset for info in infos] + [archive.start_dir]
    if (
        offsets[0] < 0
        or offsets != sorted(offsets)
        or any((info.file_size | info.compress_size) >> 63 for info in infos)
    ):
        raise zipfile.BadZipFile("The directory points outside the archive.")
    members = []
    for info, start, stop in zip(infos, offsets, offsets[1:]):
        stored_name = info.orig_filename.encode(
            "utf-8" if info.flag_bits & _UTF8_NAME_FLAG else "cp437"
        )
        entry = {
            "name": name_by_info.get(info),
            "stored_name": stored_name,
            "start": start,
            "stop": stop,
        }
        members.append(entry | {key: getattr(info, key) for key in _CODEC_FIELDS})
    return members


def inflate(member: dict, stored: bytes) -> bytes:
    """Decompress a member from the bytes between its ``start`` and ``stop``, verifying its name and checksum."""
    info = zipfile.ZipInfo()
    buffer = io.BytesIO(stored)
    for key in _CODEC_FIELDS:
        setattr(info, key, member[key])
    signature, name_size, extra_size = struct.unpack(
        _LOCAL_HEADER_FORMAT, buffer.read(struct.calcsize(_LOCAL_HEADER_FORMAT))
    )
    if signature != _LOCAL_SIGNATURE or buffer.read(name_size) != member["stored_name"]:
        raise zipfile.BadZipFile("The member's header contradicts the directory.")
    if (
        buffer.seek(extra_size, 1) + info.compress_size > len(stored)
        or info.flag_bits & _ENCRYPTED_OR_PATCHED_FLAGS
    ):
        raise zipfile.BadZipFile(
            "The member runs into the next, or cannot be read on its own."
        )
    return zipfile.ZipExtFile(buffer, "r", info).read()
