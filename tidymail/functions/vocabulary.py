"""Word lists that the cleaning rules recognise.

Both lists pair a standard abbreviation with the variants that mean the same
thing.  The rules only use them to *recognise* words: a line is never rewritten
by the cleaning itself (see ``operators.standardize`` for the optional rewrite).
Recognised words are the union of variants and abbreviations.

Changing a single word changes which rule fires on some lines, so the lists are
kept exactly as the rules were specified.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

# Compass directions: abbreviation, then its spelled-out variant.
DIRECTIONALS_TEXT = """
E: EAST
N: NORTH
NE: NORTHEAST
NW: NORTHWEST
S: SOUTH
SE: SOUTHEAST
SW: SOUTHWEST
W: WEST
"""

# Street types (USPS Publication 28 street suffixes, as the rules use them):
# abbreviation, then its variants.  TRACKS was listed twice at the source and
# appears once here.
STREET_TYPES_TEXT = """
ALY: ALEE ALLEY ALLY
ANX: ANEX ANNEX ANNX
ARC: ARCADE
AVE: AV AVEN AVENU AVENUE AVN AVNUE
BCH: BEACH
BG: BURG
BGS: BURGS
BLF: BLUF BLUFF
BLFS: BLUFFS
BLVD: BOUL BOULEVARD BOULV
BND: BEND
BR: BRANCH BRNCH
BRG: BRDGE BRIDGE
BRK: BROOK
BRKS: BROOKS
BTM: BOT BOTTM BOTTOM
BYP: BYPA BYPAS BYPASS BYPS
BYU: BAYOO BAYOU
CIR: CIRC CIRCL CIRCLE CRCL CRCLE
CIRS: CIRCLES
CLB: CLUB
CLF: CLIFF
CLFS: CLIFFS
CMN: COMMON
COR: CORNER
CORS: CORNERS
CP: CAMP CMP
CPE: CAPE
CRES: CRECENT CRESCENT CRESENT CRSCNT CRSENT CRSNT
CRK: CK CR CREEK
CRSE: COURSE
CRST: CREST
CSWY: CAUSEWAY CAUSWAY
CT: COURT CRT
CTR: CEN CENT CENTER CENTR CENTRE CNTER CNTR
CTRS: CENTERS
CTS: COURTS
CURV: CURVE
CV: COVE
CVS: COVES
CYN: CANYN CANYON CNYN
DL: DALE
DM: DAM
DR: DRIV DRIVE DRV
DRS: DRIVES
DV: DIV DIVIDE DVD
EST: ESTATE
ESTS: ESTATES
EXPY: EXP EXPR EXPRESS EXPRESSWAY EXPW
EXT: EXTENSION EXTN EXTNSN
EXTS: EXTENSIONS
FLD: FIELD
FLDS: FIELDS
FLS: FALLS
FLT: FLAT
FLTS: FLATS
FRD: FORD
FRDS: FORDS
FRG: FORG FORGE
FRGS: FORGES
FRK: FORK
FRKS: FORKS
FRST: FOREST FORESTS
FRY: FERRY FRRY
FT: FORT FRT
FWY: FREEWAY FREEWY FRWAY FRWY
GDN: GARDEN GARDN GRDEN GRDN
GDNS: GARDENS GRDNS
GLN: GLEN
GLNS: GLENS
GRN: GREEN
GRNS: GREENS
GRV: GROV GROVE
GRVS: GROVES
GTWY: GATEWAY GATEWY GATWAY GTWAY
HBR: HARB HARBOR HARBR HRBOR
HBRS: HARBORS
HL: HILL
HLS: HILLS
HOLW: HLLW HOLLOW HOLLOWS HOLWS
HTS: HEIGHT HEIGHTS HGTS HT
HVN: HAVEN HAVN
HWY: HIGHWAY HIGHWY HIWAY HIWY HWAY
INLT: INLET
IS: ISLAND ISLND
ISLE: ISLES
ISS: ISLANDS ISLNDS
JCT: JCTION JCTN JUNCTION JUNCTN JUNCTON
JCTS: JCTNS JUNCTIONS
KNL: KNOL KNOLL
KNLS: KNOLLS
KY: KEY
KYS: KEYS
LCK: LOCK
LCKS: LOCKS
LDG: LDGE LODG LODGE
LF: LOAF
LGT: LIGHT
LGTS: LIGHTS
LK: LAKE
LKS: LAKES
LN: LA LANE LANES
LNDG: LANDING LNDNG
LOOP: LOOPS
MDW: MEADOW
MDWS: MEADOWS MEDOWS
ML: MILL
MLS: MILLS
MNR: MANOR
MNRS: MANORS
MSN: MISSION MISSN MSSN
MT: MNT MOUNT
MTN: MNTAIN MNTN MOUNTAIN MOUNTIN MTIN
MTNS: MNTNS MOUNTAINS
MTWY: MOTORWAY
NCK: NECK
OPAS: OVERPASS
ORCH: ORCHARD ORCHRD
OVAL: OVL
PARK: PARKS PK PRK
PATH: PATHS
PIKE: PIKES
PKWY: PARKWAY PARKWAYS PARKWY PKWAY PKWYS PKY
PL: PLACE
PLN: PLAIN
PLNS: PLAINES PLAINS
PLZ: PLAZA PLZA
PNE: PINE
PNES: PINES
PR: PRAIRIE PRARIE PRR
PRT: PORT
PRTS: PORTS
PSGE: PASSAGE
PT: POINT
PTS: POINTS
RADL: RAD RADIAL RADIEL
RD: ROAD
RDG: RDGE RIDGE
RDGS: RIDGES
RDS: ROADS
RIV: RIVER RIVR RVR
RN: RUN
RNCH: RANCH RANCHES RNCHS
RPD: RAPID
RPDS: RAPIDS
RST: REST
RTE: ROUTE
SHL: SHOAL
SHLS: SHOALS
SHR: SHOAR SHORE
SHRS: SHOARS SHORES
SKWY: SKYWAY
SMT: SUMIT SUMITT SUMMIT
SPG: SPNG SPRING SPRNG
SPGS: SPNGS SPRINGS SPRNGS
SPUR: SPURS
SQ: SQR SQRE SQU SQUARE
SQS: SQRS SQUARES
ST: STR STREET STRT
STA: STATION STATN STN
STRA: STRAV STRAVE STRAVEN STRAVENUE STRAVN STRVN STRVNUE
STRM: STREAM STREME
STS: STREETS
TER: TERR TERRACE
TPKE: TPK TRNPK TRPK TURNPIKE TURNPK
TRAK: TRACK TRACKS TRK TRKS
TRCE: TRACE TRACES
TRFY: TRAFFICWAY
TRL: TR TRAIL TRAILS TRLS
TRWY: THROUGHWAY
TUNL: TUNEL TUNLS TUNNEL TUNNELS TUNNL
UN: UNION
UNS: UNIONS
UPAS: UNDERPASS
VIA: VDCT VIADCT VIADUCT
VIS: VIST VISTA VST VSTA
VL: VILLE
VLG: VILL VILLAG VILLAGE VILLG VILLIAGE
VLGS: VILLAGES
VLY: VALLEY VALLY VLLY
VLYS: VALLEYS
VW: VIEW
VWS: VIEWS
WALK: WALKS
WAY: WY
WL: WELL
WLS: WELLS
XING: CROSSING CRSSING CRSSNG
XRD: CROSSROAD
"""


def _parse(text: str) -> tuple[tuple[str, str], ...]:
    """Turn ``ABBR: VARIANT ...`` lines into (variant, abbreviation) pairs."""
    pairs = []
    for line in text.strip().splitlines():
        abbreviation, variants = line.split(":")
        for variant in variants.split():
            pairs.append((variant, abbreviation.strip()))
    return tuple(pairs)


@lru_cache(maxsize=None)
def street_type_pairs() -> tuple[tuple[str, str], ...]:
    """(variant, abbreviation) pairs of the street-type list."""
    return _parse(STREET_TYPES_TEXT)


@lru_cache(maxsize=None)
def directional_pairs() -> tuple[tuple[str, str], ...]:
    """(variant, abbreviation) pairs of the compass-direction list."""
    return _parse(DIRECTIONALS_TEXT)


def _words(pairs: tuple[tuple[str, str], ...]) -> tuple[str, ...]:
    return tuple(sorted({w for pair in pairs for w in pair}))


@lru_cache(maxsize=None)
def street_type_words() -> tuple[str, ...]:
    """Every recognised street-type word (variants and abbreviations), sorted."""
    return _words(street_type_pairs())


@lru_cache(maxsize=None)
def directional_words() -> tuple[str, ...]:
    """Every recognised compass word (variants and abbreviations), sorted."""
    return _words(directional_pairs())


@lru_cache(maxsize=None)
def street_type_abbreviations() -> dict[str, str]:
    """Word to standard abbreviation; an abbreviation maps to itself."""
    mapping = {abbr: abbr for _, abbr in street_type_pairs()}
    mapping.update(dict(street_type_pairs()))
    return mapping


@lru_cache(maxsize=None)
def directional_abbreviations() -> dict[str, str]:
    """Compass word to standard abbreviation; an abbreviation maps to itself."""
    mapping = {abbr: abbr for _, abbr in directional_pairs()}
    mapping.update(dict(directional_pairs()))
    return mapping


def street_type_vocabulary(spark: SparkSession) -> DataFrame:
    """The street-type pairs as a two-column DataFrame (variant, abbreviation)."""
    return spark.createDataFrame(list(street_type_pairs()), "variant string, abbreviation string")


def directional_vocabulary(spark: SparkSession) -> DataFrame:
    """The compass pairs as a two-column DataFrame (variant, abbreviation)."""
    return spark.createDataFrame(list(directional_pairs()), "variant string, abbreviation string")
