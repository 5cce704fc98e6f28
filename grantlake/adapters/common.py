"""Shared pieces of the funder adapters.

Every adapter is ``DataFrame -> DataFrame`` and ends in ``conform_awards``,
which projects to the 24 canonical fields with their types; fields an
adapter does not map are typed nulls and the schema version gets its
default.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.schema import AWARD_FIELDS, IDENTIFIER, PARTICIPANT, SCHEMA_VERSION_DEFAULT

# Funder names and Research Organization Registry ids per adapter, as the
# published datasets carry them (name, ROR id).
FUNDERS = {
    "gates": ("Bill & Melinda Gates Foundation", "https://ror.org/0456r8d26"),
    "neh": ("National Endowment for the Humanities", "https://ror.org/02vdm1p28"),
    "arcadia": ("Arcadia Fund", "https://ror.org/051z6e826"),
    "wellcome": ("The Wellcome Trust", "https://ror.org/029chgv08"),
    "rwjf": ("Robert Wood Johnson Foundation", "https://ror.org/02ymmdj85"),
    "nih": ("National Institutes of Health", "https://ror.org/01cwqze88"),
    "czi": ("Chan Zuckerberg Initiative", "https://ror.org/02qenvm24"),
    "knight": ("John S. and James L. Knight Foundation", "https://ror.org/00mn6be63"),
    "nasa": ("National Aeronautics and Space Administration", "https://ror.org/027ka1x80"),
    "mellon": ("Andrew W. Mellon Foundation", "https://ror.org/04jsh2530"),
    "kress": ("Samuel H. Kress Foundation", "https://ror.org/00akqa526"),
    "dfg": ("Deutsche Forschungsgemeinschaft", "https://ror.org/018mejw64"),
    "doris_duke": ("Doris Duke Charitable Foundation", "https://ror.org/04n65rp89"),
    "helmsley": ("Leona M. and Harry B. Helmsley Charitable Trust", "https://ror.org/011x6n313"),
    "hewlett": ("William and Flora Hewlett Foundation", "https://ror.org/04hd1y677"),
    "imls": ("Institute of Museum and Library Services", "https://ror.org/030prv062"),
    "jsmf": ("James S. McDonnell Foundation", "https://ror.org/03dy4aq19"),
    "macarthur": ("John D. and Catherine T. MacArthur Foundation", "https://ror.org/00dxczh48"),
    "moore": ("Gordon and Betty Moore Foundation", "https://ror.org/006wxqw41"),
    "simons": ("Simons Foundation", "https://ror.org/01cmst727"),
    "sloan": ("Alfred P. Sloan Foundation", "https://ror.org/052csg198"),
    "sshrc": ("Social Sciences and Humanities Research Council", "https://ror.org/04j5jqy92"),
    "templeton": ("John Templeton Foundation", "https://ror.org/035tnyy05"),
}

# ``source`` label per adapter, as the published datasets spell them.
SOURCES = {
    "gates": "gatesfoundation.org",
    "neh": "https://apps.neh.gov/open/data/",
    "arcadia": "arcadia.org.uk__360giving-export",
    "wellcome": "wellcome.org_360giving-export",
    "rwjf": "rwjf.org",
    "nih": "NIH RePORTER API",
    "czi": "chanzuckerberg.com",
    "knight": "Knight Foundation",
    "nasa": "NASA",
    "mellon": "mellon.org",
    "kress": "kressfoundation.org",
    "dfg": "dfg.de",
    "doris_duke": "dorrisduke.org",
    "helmsley": "helmsleytrust.org",
    "hewlett": "hewlett.org",
    "imls": "imls.gov",
    "jsmf": "grants.jsmf.org",
    "macarthur": "macfound.org",
    "moore": "moore.org",
    "simons": "simonsfoundation.org",
    "sloan": "https://sloan.org/fellows-database",
    "sloan_fellows": "https://sloan.org/fellows-database",
    "sshrc": "http://www.outil.ost.uqam.ca/CRSH/RechProj.aspx",
    "templeton": "templeton.org",
}


def funder_columns(key: str) -> dict[str, Column]:
    name, ror = FUNDERS[key]
    return {"source": F.lit(SOURCES[key]), "funder_org_name": F.lit(name), "funder_org_ror_id": F.lit(ror)}


def conform_awards(df: DataFrame, mapping: Mapping[str, Column], version: str = SCHEMA_VERSION_DEFAULT) -> DataFrame:
    """Project to the canonical award fields, in order, with their types."""
    unknown = set(mapping) - {f.name for f in AWARD_FIELDS}
    if unknown:
        raise ValueError(f"not award fields: {sorted(unknown)}")
    cols = []
    for field in AWARD_FIELDS:
        if field.name in mapping:
            expr = mapping[field.name]
        elif field.name == "_award_schema_version":
            expr = F.lit(version)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def participant(full_name: Column, is_pi: Column | bool = False, grant_role: Column | str | None = None,
                affiliations: Column | None = None, first_name: Column | None = None,
                last_name: Column | None = None, identifiers: Column | None = None) -> Column:
    """A participant struct with every field typed."""
    def lit_or(c, typ):
        if c is None:
            return F.lit(None).cast(typ)
        return (c if isinstance(c, Column) else F.lit(c)).cast(typ)
    return F.struct(
        lit_or(full_name, "string").alias("full_name"),
        lit_or(is_pi, "boolean").alias("is_pi"),
        lit_or(affiliations, T.ArrayType(T.StringType())).alias("affiliations"),
        lit_or(grant_role, "string").alias("grant_role"),
        lit_or(first_name, "string").alias("first_name"),
        F.lit(None).cast("string").alias("middle_name"),
        lit_or(last_name, "string").alias("last_name"),
        F.lit(None).cast("string").alias("suffix"),
        lit_or(identifiers, T.ArrayType(IDENTIFIER)).alias("identifiers"),
    )


def identifier(id_type: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.array(F.struct(F.lit(id_type).alias("id_type"),
                                                      value.cast("string").alias("id_value"))))


def named_only(people: Column) -> Column:
    """Drop participants without a name; an empty result becomes null."""
    kept = F.filter(people, lambda p: p.getField("full_name").isNotNull() & (F.trim(p.getField("full_name")) != ""))
    return F.when(F.size(kept) > 0, kept).cast(T.ArrayType(PARTICIPANT))


def first_pi_name(people: Column) -> Column:
    """Name of the first PI participant."""
    return F.get(F.filter(people, lambda p: F.coalesce(p.getField("is_pi"), F.lit(False))), 0).getField("full_name")


def raw_json(*cols: str | Column) -> Column:
    """The source record as JSON text, nulls kept."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def money(text: Column, mode: str = "symbols") -> Column:
    """Amount text to a double.

    ``symbols`` removes ``$``, ``,`` and white space and keeps a sign;
    ``numeric`` keeps only digits and dots.  Text that is not a number
    afterwards gives null.
    """
    if mode == "symbols":
        cleaned = F.regexp_replace(text, r"[$,\s]", "")
        return F.when(cleaned.rlike(r"^[-+]?(\d+\.?\d*|\.\d+)$"), cleaned.try_cast("double"))
    if mode == "numeric":
        cleaned = F.regexp_replace(text, r"[^0-9.]", "")
        return F.when(cleaned.rlike(r"^(\d+\.?\d*|\.\d+)$"), cleaned.try_cast("double"))
    raise ValueError(f"unknown amount mode {mode!r}")
