"""Name rules for packages and archive members, as Catalyst expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Package file name: NSI, a four-digit period MMYY, a 1-3 digit update number, .zip (any case).
PACKAGE_NAME_PATTERN = r"(?i)\ANSI([0-9]{4})([0-9]{1,3})\.zip\z"
# Convertible XML member: four letters or digits naming the table, four digits of period, .xml.
XML_MEMBER_PATTERN = r"(?i)\A([A-Za-z0-9]{4})[0-9]{4}\.xml\z"
# Convertible DBF member: three to six letters or digits naming the table, four digits, .dbf.
DBF_MEMBER_PATTERN = r"(?i)\A([A-Za-z0-9]{3,6})[0-9]{4}\.dbf\z"
# Converted bundle folder inside an export path: NSI<MMYY><update>_CONVERTED.
BUNDLE_FOLDER_PATTERN = r"(?:^|/)NSI([0-9]{4})([0-9]{1,3})_CONVERTED/"


def file_name(path: Column) -> Column:
    """The part of a path after the last '/'."""
    return F.substring_index(path, "/", -1)


def package_key(path: Column) -> tuple[Column, Column, Column]:
    """(valid, nsi_ot_per, nsi_number) of a package path; period and update stay strings."""
    name = file_name(path)
    valid = name.rlike(PACKAGE_NAME_PATTERN)
    period = F.when(valid, F.regexp_extract(name, PACKAGE_NAME_PATTERN, 1))
    number = F.when(valid, F.regexp_extract(name, PACKAGE_NAME_PATTERN, 2))
    return valid, period, number


def member_ext(filename: Column) -> Column:
    """Lower-cased text after the last '.', or null when the name has no extension."""
    return F.when(F.instr(filename, ".") > 0, F.lower(F.substring_index(filename, ".", -1)))


def member_basename(filename: Column) -> Column:
    """Stem less its last four characters when those are all digits, lower-cased."""
    stem = F.regexp_extract(filename, r"^(.*)\.[^.]*$", 1)
    tail = F.substring(stem, -4, 4)
    cut = F.substring(stem, F.lit(1), F.greatest(F.length(stem) - 4, F.lit(0)))
    return F.lower(F.when((F.length(stem) > 0) & tail.rlike(r"^[0-9]+$"), cut).otherwise(stem))


def member_table(filename: Column, ext: Column) -> Column:
    """Target table of a member, or null when its name does not qualify for conversion."""
    return (
        F.when((ext == "xml") & filename.rlike(XML_MEMBER_PATTERN),
               F.lower(F.regexp_extract(filename, XML_MEMBER_PATTERN, 1)))
        .when((ext == "dbf") & filename.rlike(DBF_MEMBER_PATTERN),
              F.lower(F.regexp_extract(filename, DBF_MEMBER_PATTERN, 1)))
    )


def schema_file_for(filename: Column) -> Column:
    """Schema file that an XML member asks for: its first four characters, lower-cased, + '.xsd'."""
    return F.concat(F.lower(F.substring(filename, 1, 4)), F.lit(".xsd"))
