"""Builders for synthetic XLSX and JPEG test files."""

import io
import struct
import zipfile

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_xlsx(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX file from each sheet's row XML and the shared strings XML."""
    sheet_entries = "".join(
        f'<sheet name="{name}" r:id="s{n}"/>' for n, name in enumerate(sheets)
    )
    relationships = "".join(
        f'<Relationship Id="s{n}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{"/xl/" * (n % 2)}w{n}.xml"/>'
        for n in range(len(sheets))
    )
    relationships += f'<Relationship Id="t" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="strings.xml"/>'
    parts = {
        "workbook.xml": f'<workbook xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheet_entries}</sheets></workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for n, rows in enumerate(sheets.values()):
        parts[f"w{n}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def build_inline_text_row(*cells: str) -> str:
    """Build the XML for a worksheet row of inline strings without cell references."""
    return (
        "<row>"
        + "".join(f'<c t="inlineStr"><is><t>{c}</t></is></c>' for c in cells)
        + "</row>"
    )


def build_jpeg_segment(marker: int, payload: bytes) -> bytes:
    """Build a single JPEG header segment."""
    return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload


def build_jpeg(
    width: int, height: int, frame_marker: int = 0xC0, before_frame: bytes = b""
) -> bytes:
    """Build a JPEG file with complete headers, eight bytes of scan data and the EOI marker."""
    frame = build_jpeg_segment(
        frame_marker, struct.pack(">BHHB", 8, height, width, 1) + b"\x01\x11\x00"
    )
    scan = build_jpeg_segment(0xDA, b"\x01\x01\x00\x00\x3f\x00")
    return b"\xff\xd8" + before_frame + frame + scan + bytes(8) + b"\xff\xd9"
