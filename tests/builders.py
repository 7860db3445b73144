"""Small made-up inputs for the tests: XSD text, XML documents, dBase files and ZIP archives."""

import datetime
import io
import struct
import zipfile


def schema_text(**elements):
    """XSD text of nested elements: a dict holds further elements, anything else is text; a name ending in _s repeats."""
    def declare(name, content):
        repeats = ' maxOccurs="unbounded"' if name.endswith("_s") else ""
        head = f'<xs:element name="{name.removesuffix("_s")}"{repeats}'
        if not isinstance(content, dict):
            return f'{head} type="xs:string"/>'
        inside = "".join(declare(*item) for item in content.items())
        return f"{head}><xs:complexType><xs:sequence>{inside}</xs:sequence></xs:complexType></xs:element>"

    body = "".join(declare(*item) for item in elements.items())
    return f'<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema">{body}</xs:schema>'


V016_XSD = schema_text(packet={"zap_s": {"IDDT": 1, "DTNAME": 1, "DTRULE": {"RULE_s": 1}, "DATEBEG": 1, "DATEEND": 1}})
NO_RECORD_XSD = schema_text(packet={"zap": {"ID": 1}})

# The worked example: mixed-case record tags, a repeated leaf, an empty and a missing element.
V016_DOC = b"""<PACKET>
  <zap><IDDT> 007 </IDDT><dtname>Alpha</dtname><DTRULE><RULE>a</RULE><RULE>b</RULE></DTRULE>
       <DATEBEG>01.01.2025</DATEBEG><DATEEND/></zap>
  <ZAP><IDDT>8</IDDT><DTNAME>Beta</DTNAME><DATEBEG>01.02.2025</DATEBEG><EXTRA>x</EXTRA></ZAP>
</PACKET>"""

NAMESPACED_DOC = ('<?xml version="1.0" encoding="windows-1251"?>'
                  '<p:packet xmlns:p="urn:made-up"><p:zap><p:IDDT> 1 </p:IDDT>'
                  '<p:DTNAME><![CDATA[Имя]]></p:DTNAME></p:zap></p:packet>').encode("cp1251")


def dbf(fields, records, code_page=0xC9, deleted=(), terminator=True, count=None):
    """A dBase III file: fields [(name, type, length, decimals)], records as lists of bytes values."""
    record_len = 1 + sum(f[2] for f in fields)
    header_len = 32 + 32 * len(fields) + 1
    n = len(records) if count is None else count
    head = struct.pack("<B3BIHH", 3, 124, 1, 1, n, header_len, record_len) + b"\x00" * 17 + bytes([code_page]) + b"\x00\x00"
    desc = b""
    for name, ftype, length, decimals in fields:
        desc += name.encode("ascii").ljust(11, b"\x00") + ftype.encode("ascii") + b"\x00" * 4 + bytes([length, decimals]) + b"\x00" * 14
    body = b""
    for i, values in enumerate(records):
        body += (b"*" if i in deleted else b" ") + b"".join(v.ljust(f[2])[:f[2]] for v, f in zip(values, fields))
    return head + desc + b"\r" + body + (b"\x1a" if terminator else b"")


def zip_bytes(members, corrupt=()):
    """A ZIP archive of (name, bytes); members named in ``corrupt`` get a wrong CRC."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for name, data in members:
            info = zipfile.ZipInfo(name, date_time=(2025, 1, 2, 3, 4, 6))
            info.compress_type = zipfile.ZIP_STORED if name in corrupt else zipfile.ZIP_DEFLATED
            zf.writestr(info, data)
    raw = bytearray(buf.getvalue())
    for name, data in members:
        if name in corrupt:
            at = raw.find(data)
            raw[at] ^= 0xFF
    return bytes(raw)


def listing(spark, rows):
    """Files in the binaryFile layout from (path, bytes) pairs."""
    t = datetime.datetime(2025, 1, 2, 3, 4, 5)
    return spark.createDataFrame([(p, t + datetime.timedelta(minutes=i), len(c), bytearray(c))
                                  for i, (p, c) in enumerate(rows)],
                                 "path string, modification_time timestamp, length long, content binary")


def schemas(spark, rows):
    return spark.createDataFrame(rows, "file_name string, content string")
