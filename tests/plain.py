"""Row-by-row Python reference implementations of the library's Spark expressions."""

import io
import re
from urllib.parse import unquote

from clickloom.functions.text import WHITESPACE


def domain(url):
    if url is None:
        return None
    normalized_url = unquote(re.sub("(?:https*://)+", "http://", url).strip(WHITESPACE))
    normalized_url = normalized_url.lstrip("".join(map(chr, range(0x21)))).translate(
        dict.fromkeys(b"\t\r\n")
    )
    scheme, colon, rest = normalized_url.partition(":")
    if not colon or scheme.lower() not in ("http", "https"):
        return None
    return (
        re.split("[/?#]", rest[2:])[0].removeprefix("www.")
        if rest.startswith("//")
        else ""
    )


def encode_avro_long(value):
    zigzag = (value << 1) ^ (value >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def encode_avro_message(schema_id, *values):
    encoded_fields = [
        (
            encode_avro_long(v)
            if isinstance(v, int)
            else encode_avro_long(len(v.encode())) + v.encode()
        )
        for v in values
    ]
    return b"\0" + schema_id.to_bytes(4, "big") + b"".join(encoded_fields)


def decode_visit_message(payload):
    """Return (schema ID, uid, label, epoch seconds, url), or None if the payload cannot be decoded."""
    if payload is None or payload[:5] not in (b"\0\0\0\0\1", b"\0\0\0\0\2"):
        return None
    body = io.BytesIO(payload[5:])

    def read_bytes(count):
        if not 0 <= count <= len(payload) - 5 - body.tell():
            raise ValueError("bytes are missing")
        return body.read(count)

    def read_long():
        zigzag = 0
        for shift in range(0, 70, 7):
            byte = read_bytes(1)[0]
            zigzag |= (byte & 0x7F) << shift
            if byte < 0x80 and zigzag < 2**64:
                return (zigzag >> 1) ^ -(zigzag & 1)
        raise ValueError("more than 64 bits")

    try:
        uid = read_bytes(read_long()).decode()
        label = read_bytes(read_long()).decode()
        timestamp = read_long()
        url = read_bytes(read_long()).decode()
    except ValueError:
        return None
    return (
        None
        if body.read()
        else (
            payload[4],
            uid,
            label,
            timestamp // 1000 if payload[4] == 1 else timestamp,
            url,
        )
    )
