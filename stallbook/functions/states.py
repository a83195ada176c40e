"""US states, however a buyer or a marketplace spelled them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.functions.columns import ColumnOrName, reusable
from stallbook.functions.text import trim, full_match_pattern

# Postal code, then English and Chinese names, of the 50 states and the District of Columbia.
STATE_NAMES = {
    "AL": ("Alabama", "阿拉巴马"),
    "AK": ("Alaska", "阿拉斯加"),
    "AZ": ("Arizona", "亚利桑那"),
    "AR": ("Arkansas", "阿肯色"),
    "CA": ("California", "加利福尼亚", "加州"),
    "CO": ("Colorado", "科罗拉多"),
    "CT": ("Connecticut", "康涅狄格"),
    "DE": ("Delaware", "特拉华"),
    "FL": ("Florida", "佛罗里达"),
    "GA": ("Georgia", "佐治亚", "乔治亚"),
    "HI": ("Hawaii", "夏威夷"),
    "ID": ("Idaho", "爱达荷"),
    "IL": ("Illinois", "伊利诺伊"),
    "IN": ("Indiana", "印第安纳"),
    "IA": ("Iowa", "艾奥瓦", "爱荷华"),
    "KS": ("Kansas", "堪萨斯"),
    "KY": ("Kentucky", "肯塔基"),
    "LA": ("Louisiana", "路易斯安那"),
    "ME": ("Maine", "缅因"),
    "MD": ("Maryland", "马里兰"),
    "MA": ("Massachusetts", "马萨诸塞"),
    "MI": ("Michigan", "密歇根"),
    "MN": ("Minnesota", "明尼苏达"),
    "MS": ("Mississippi", "密西西比"),
    "MO": ("Missouri", "密苏里"),
    "MT": ("Montana", "蒙大拿"),
    "NE": ("Nebraska", "内布拉斯加"),
    "NV": ("Nevada", "内华达"),
    "NH": ("New Hampshire", "新罕布什尔"),
    "NJ": ("New Jersey", "新泽西"),
    "NM": ("New Mexico", "新墨西哥"),
    "NY": ("New York", "纽约"),
    "NC": ("North Carolina", "北卡罗来纳"),
    "ND": ("North Dakota", "北达科他"),
    "OH": ("Ohio", "俄亥俄"),
    "OK": ("Oklahoma", "俄克拉荷马"),
    "OR": ("Oregon", "俄勒冈"),
    "PA": ("Pennsylvania", "宾夕法尼亚"),
    "RI": ("Rhode Island", "罗德岛"),
    "SC": ("South Carolina", "南卡罗来纳"),
    "SD": ("South Dakota", "南达科他"),
    "TN": ("Tennessee", "田纳西"),
    "TX": ("Texas", "德克萨斯", "德州"),
    "UT": ("Utah", "犹他"),
    "VT": ("Vermont", "佛蒙特"),
    "VA": ("Virginia", "弗吉尼亚"),
    "WA": ("Washington", "华盛顿"),
    "WV": ("West Virginia", "西弗吉尼亚"),
    "WI": ("Wisconsin", "威斯康星"),
    "WY": ("Wyoming", "怀俄明"),
    "DC": ("District of Columbia", "华盛顿特区"),
}

# A map is searched from its start, and most cells hold a code.
_STATE_CODE_BY_ALIAS = ",".join(
    [f"{code}:{code}" for code in STATE_NAMES]
    + [
        f"{name.upper()}:{code}"
        for code, names in STATE_NAMES.items()
        for name in names
    ]
)


def lookup_state_code(cell: ColumnOrName) -> Column:
    """The code of the state that a cell names, ignoring case, dots and padding. Else null."""
    codes = F.str_to_map(F.lit(_STATE_CODE_BY_ALIAS))
    spelling = F.upper(cell)
    return F.coalesce(
        F.try_element_at(codes, spelling),
        F.try_element_at(codes, trim(F.replace(spelling, F.lit(".")))),
    )


@reusable
def state_code(cell: ColumnOrName) -> Column:
    """The state's code. Any other two letters, such as a territory, stay as written. Else ''."""
    two_letters = F.regexp_extract(cell, full_match_pattern(r"(\p{L}{2})"), 1)
    return F.coalesce(lookup_state_code(cell), two_letters, F.lit(""))
