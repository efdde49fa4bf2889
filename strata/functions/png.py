"""A small PNG decoder (zlib + numpy), used inside pandas UDFs.

Reads every colour type at every bit depth the format allows, interlaced or not. Samples come
out as 8 bits: smaller ones are scaled up, 16-bit ones keep their high byte. A file that is
truncated or corrupt raises ``ValueError``.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
CHANNELS = {0: 1, 2: 3, 3: 3, 4: 2, 6: 4}
DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# Interlaced images store seven passes: first column and row, then column and row step.
PASSES = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


def _samples(raw: bytes, width: int, height: int, stored: int, depth: int) -> np.ndarray:
    """One pass as (height, width, stored) samples of ``depth`` bits, 16-bit ones cut to 8."""
    stride = -(-width * stored * depth // 8)
    lines = _unfilter(raw, stride, height, max(1, stored * depth // 8))
    if depth == 16:
        lines = lines[:, ::2]
    elif depth < 8:
        bits = np.unpackbits(lines, axis=1).reshape(height, -1, depth)
        lines = np.packbits(bits, axis=2)[..., 0] >> (8 - depth)
    return lines[:, :width * stored].reshape(height, width, stored)


def _pixels(raw: bytes, width: int, height: int, stored: int, depth: int, interlaced: bool) -> np.ndarray:
    if not interlaced:
        return _samples(raw, width, height, stored, depth)
    pixels, at = np.zeros((height, width, stored), np.uint8), 0
    for x, y, right, down in PASSES:
        columns, rows = -(-(width - x) // right), -(-(height - y) // down)
        if columns > 0 and rows > 0:
            size = rows * (1 + -(-columns * stored * depth // 8))
            pixels[y::down, x::right] = _samples(raw[at:at + size], columns, rows, stored, depth)
            at += size
    if at != len(raw):
        raise ValueError("image data has the wrong length")
    return pixels


def _unfilter(raw: bytes, stride: int, height: int, bpp: int) -> np.ndarray:
    if len(raw) != height * (stride + 1):
        raise ValueError("image data has the wrong length")
    rows = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.int32)
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        kind = rows[y, 0]
        line = rows[y, 1:].astype(np.int32)
        if kind == 0:
            cur = line
        elif kind == 1:
            cur = (np.cumsum(line.reshape(-1, bpp), axis=0) % 256).reshape(stride)
        elif kind == 2:
            cur = (line + prev) % 256
        elif kind in (3, 4):
            cur = np.zeros(stride, dtype=np.int32)
            for i in range(stride):
                left = cur[i - bpp] if i >= bpp else 0
                up = prev[i]
                if kind == 3:
                    pred = (left + up) // 2
                else:
                    ul = prev[i - bpp] if i >= bpp else 0
                    p = left + up - ul
                    pa, pb, pc = abs(p - left), abs(p - up), abs(p - ul)
                    pred = left if pa <= pb and pa <= pc else (up if pb <= pc else ul)
                cur[i] = (line[i] + pred) % 256
        else:
            raise ValueError(f"unknown filter type {kind}")
        out[y] = cur
        prev = cur
    return out.astype(np.uint8)


def decode_png(data: bytes) -> np.ndarray:
    """Pixels as a ``(height, width, channels)`` uint8 array (palette images as RGB)."""
    if not data or not data.startswith(SIGNATURE):
        raise ValueError("not a PNG file")
    pos = len(SIGNATURE)
    header = None
    palette = None
    idat = []
    ended = False
    while pos + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + length]
        if len(body) != length or pos + 12 + length > len(data):
            raise ValueError("truncated chunk")
        crc = struct.unpack(">I", data[pos + 8 + length:pos + 12 + length])[0]
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise ValueError("chunk checksum mismatch")
        pos += 12 + length
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
    if header is None or not ended or not idat:
        raise ValueError("incomplete PNG")
    width, height, depth, color, _, _, interlace = header
    if depth not in DEPTHS.get(color, ()) or interlace > 1 or not width or not height:
        raise ValueError("impossible PNG header")
    stored = 1 if color == 3 else CHANNELS[color]
    raw = zlib.decompress(b"".join(idat))
    pixels = _pixels(raw, width, height, stored, depth, interlace == 1)
    if color == 3:
        if palette is None:
            raise ValueError("palette image without palette")
        return palette[pixels[..., 0]]
    return pixels * np.uint8(255 // ((1 << depth) - 1)) if depth < 8 else pixels


def png_info(data: bytes) -> tuple[int, int, int] | None:
    """(width, height, channels as stored) of a decodable PNG, else None."""
    try:
        px = decode_png(data)
    except (ValueError, zlib.error, struct.error, IndexError):
        return None
    return px.shape[1], px.shape[0], px.shape[2]


def rgb_pixels(data: bytes, size: int = 64) -> np.ndarray:
    """Nearest-neighbour resize to ``size`` x ``size`` RGB, as one flat uint8 array.

    Output pixel (i, j) takes source row floor((i + 0.5) * h / size) and column
    floor((j + 0.5) * w / size). Grey repeats its channel; alpha is dropped.
    """
    px = decode_png(data)
    h, w, c = px.shape
    if c in (1, 2):
        px = np.repeat(px[..., :1], 3, axis=2)
    else:
        px = px[..., :3]
    rows = np.floor((np.arange(size) + 0.5) * h / size).astype(int)
    cols = np.floor((np.arange(size) + 0.5) * w / size).astype(int)
    return px[rows][:, cols].reshape(-1)


def scaled(pixels: np.ndarray) -> np.ndarray:
    """8-bit values in [0, 1]."""
    return pixels.astype(np.float64) / 255.0


def rgb_features(data: bytes, size: int = 64) -> np.ndarray:
    """The resized pixels, scaled to [0, 1]."""
    return scaled(rgb_pixels(data, size))
