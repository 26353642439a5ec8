"""Reading parts of members of a ZIP archive in any store, without extracting it."""

from __future__ import annotations

import struct
from dataclasses import dataclass

from wharf.llm.storage import locate

STORED = 0
FULL_16, FULL_32 = 0xFFFF, 0xFFFFFFFF
END = struct.Struct("<4s4H2LH")  # end of the central directory
END_64 = struct.Struct("<4sQ2H2L4Q")
LOCATOR_64 = struct.Struct("<4sLQL")
ENTRY = struct.Struct("<4s6H3L5H2L")  # one member in the central directory
LOCAL = struct.Struct("<4s5H3L2H")  # the header before a member's data


@dataclass(frozen=True)
class Member:
    method: int
    size: int
    header: int


class ZipArchive:
    """The members of an archive by name; stored ones can be read from any position."""

    def __init__(self, uri: str) -> None:
        self.uri = uri
        store, path = locate(uri)
        self.file = store.open_input_file(path)
        self.members = self._directory()

    def __enter__(self) -> ZipArchive:
        return self

    def __exit__(self, *_: object) -> None:
        self.file.close()

    def _at(self, start: int, size: int) -> bytes:
        return self.file.read_at(size, start)

    def _directory(self) -> dict[str, Member]:
        total = self.file.size()
        tail_at = max(0, total - END.size - FULL_16)  # a comment may follow
        tail = self._at(tail_at, total - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        while end >= 0 and (len(tail) < end + END.size or end + END.size + END.unpack_from(tail, end)[7] > len(tail)):
            end = tail.rfind(b"PK\x05\x06", 0, end)
        if end < 0:
            raise ValueError(f"{self.uri} is not a ZIP archive")
        _, _, _, _, count, size, start, _ = END.unpack_from(tail, end)
        if count == FULL_16 or FULL_32 in (size, start):
            at = tail_at + end - LOCATOR_64.size
            if at >= 0 and (found := self._at(at, LOCATOR_64.size)).startswith(b"PK\x06\x07"):
                record = END_64.unpack(self._at(LOCATOR_64.unpack(found)[2], END_64.size))
                if record[0] != b"PK\x06\x06":
                    raise ValueError(f"{self.uri} has a damaged ZIP64 directory")
                count, size, start = record[7:]
        data, at, members = self._at(start, size), 0, {}
        for _ in range(count):
            field = ENTRY.unpack_from(data, at)
            if field[0] != b"PK\x01\x02":
                raise ValueError(f"{self.uri} has a damaged directory")
            flags, method, packed, plain, header = field[3], field[4], field[8], field[9], field[16]
            names, extras, comment = field[10:13]
            at += ENTRY.size
            name = data[at:at + names].decode("utf-8" if flags & 0x800 else "cp437")
            packed, header = self._wide(data[at + names:at + names + extras], plain, packed, header)
            members[name] = Member(method, packed, header)
            at += names + extras + comment
        return members

    @staticmethod
    def _wide(extra: bytes, plain: int, packed: int, header: int) -> tuple[int, int]:
        """Size and place of a member, from the ZIP64 field where the 32-bit ones are full."""
        at = 0
        while at + 4 <= len(extra):
            kind, size = struct.unpack_from("<2H", extra, at)
            if kind == 1:
                values = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
                if plain == FULL_32:
                    next(values)
                packed = next(values) if packed == FULL_32 else packed
                header = next(values) if header == FULL_32 else header
            at += 4 + size
        return packed, header

    def read(self, name: str, start: int = 0, size: int | None = None) -> bytes:
        """``size`` bytes of a stored member from ``start``, or all that follow."""
        member = self.members[name]
        if member.method != STORED:
            raise ValueError(f"{name} in {self.uri} is compressed; only stored members can be read in parts")
        names, extras = LOCAL.unpack(self._at(member.header, LOCAL.size))[9:]
        left = max(0, member.size - start)
        return self._at(member.header + LOCAL.size + names + extras + start, left if size is None else min(size, left))
