"""Regex patterns, given names and per-script alphabets for detecting and replacing PII."""

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """alice amélie ana anna barbara camille carmen catherine chloé claire
        elena elizabeth emily emma fatima hannah helen ingrid isabel jane jennifer jessica julia
        karen katharina laura linda lisa lucía margaret maria marie mary maría monika nancy nathalie
        olivia patricia petra priya sabine sandra sarah sophie susan ursula""",
    (
        "latin",
        "male",
    ): """ahmed alejandro andreas andrew anthony antonio carlos charles christopher
        daniel david diego francisco françois george hans jacques james javier john joseph josé juan
        jürgen klaus luis manuel matthew michael michel miguel mohammed nicolas pablo paul pedro
        peter philippe pierre rahul richard robert stefan steven thomas william wolfgang""",
    (
        "cyrillic",
        "female",
    ): """анастасия анна екатерина елена ирина мария наталья ольга светлана
        татьяна""",
    (
        "cyrillic",
        "male",
    ): """александр алексей андрей владимир дмитрий иван михаил николай павел
        сергей""",
    ("greek", "female"): "αγγελική βασιλική γεωργία δήμητρα ελένη κατερίνα μαρία σοφία",
    (
        "greek",
        "male",
    ): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος",
}
TITLES = (
    "Dr",
    "Frau",
    "Herr",
    "Miss",
    "Mlle",
    "Mme",
    "Mr",
    "Mrs",
    "Ms",
    "Prof",
    "Sr",
    "Sra",
)
# Gendered surname suffixes, which are preserved in surrogate names.
GENDERED_ENDINGS = "[оеё]ва?|ина?|ская|ский|[οόηήαά]ς|ου|[oe]va?|ová|sk[aiy]|son|dóttir"
# European country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
}


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


def _iban_pattern(length: int, countries: str) -> str:
    """Build a regex for these countries' IBANs, either unspaced or in groups of four."""
    n_groups, remainder = divmod(length - 4, 4)
    last_group = rf" ?[A-Z\d]{{{remainder}}}" if remainder else ""
    return rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]{{4}}){{{n_groups}}}{last_group}"


# (pattern, replacement alphabet) pairs. Each character is replaced using the first matching pair.
ALPHABETS = (
    ("[0-9]", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghklmnprstvw"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("[αάεέηήιίοόυύωώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArabic}", _char_range("ت", "غ")),
    (r"\p{IsHebrew}", _char_range("א", "ת")),
    (r"\p{IsDevanagari}", _char_range("क", "न")),
    (r"\p{IsHiragana}", _char_range("か", "も")),
    (r"\p{IsKatakana}", _char_range("カ", "モ")),
    (r"\p{IsHangul}", "가나다라마바사아자차카타파하"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗"),
    (r"[\p{L}\p{N}]", _char_range("a", "z")),
)

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = "[0-9A-Fa-f]"
_HEXTET = f"(?::{_HEX}{{1,4}})"

# These patterns have no capturing groups. If two match at one position, the first takes precedence.
FORMAT_PATTERNS = {
    "email": r"(?<![._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"[23Ff]{_HEX}{{3}}(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}})",
    "mac": rf"(?<!:{_HEX}{{2}}:){_HEX}{{2}}(?::{_HEX}{{2}}){{5}}(?!:{_HEX})",
    "iban": rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(map(_iban_pattern, IBAN_COUNTRIES, IBAN_COUNTRIES.values()))})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "card": r"(?<!\d\.)\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
    ),
    "access_key": r"AKIA[A-Z0-9]{16}",
}
# Secrets have no fixed format, so they are detected by the preceding assignment (e.g. "token=").
SECRET_ASSIGNMENT_PATTERN = (
    r"(?=[\w/+-]{12})"
    r"""(?<=(?i:token|secret|key|password)["']? ?[=:] ?["']?)"""
    r"[A-Za-z_/+-]*+\d[\w/+-]*+"
)
STRUCTURED_PII_PATTERN = "|".join(
    (*FORMAT_PATTERNS.values(), SECRET_ASSIGNMENT_PATTERN)
)

NAME_WORD_PATTERN = r"\p{Lu}\p{Ll}++(?:\p{Lu}\p{Ll}++)?+"
_GIVEN_NAME_PATTERN = "|".join(
    name.capitalize() for names in GIVEN_NAMES.values() for name in names.split()
)
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)}){WORD_END}\.?"
# Matches a title or known given name, optional further ones or initials, then a distinct surname.
PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?<lead>{_TITLE_PATTERN}|{_GIVEN_NAME_PATTERN})(?! \k<lead>{WORD_END})"
    rf"(?: (?:{_TITLE_PATTERN}|{_GIVEN_NAME_PATTERN}|\p{{Lu}}\.)){{0,3}}"
    rf" (?!{_TITLE_PATTERN})(?:O')?{NAME_WORD_PATTERN}(?:-{NAME_WORD_PATTERN})?"
)

# This prefilter matches within or just before every PII mention. It starts with a rare character,
# so it rules out non-matching texts several times faster than the full patterns do.
PII_PREFILTER_PATTERN = (
    r"[0-9:=@\p{Lu}](?:"
    r"(?<=\d)[\d .()-]{6}"
    r"|(?<=@)"
    r"""|(?<=[=:]) ?["']?[\w/+-]{12}"""
    rf"|(?<=:){_HEX}{{0,4}}:"
    r"|[A-Z]\d\d"
    r"|KIA"
    r"|\p{Ll}++ \p{Lu}"
    rf"|\p{{Ll}}++(?=\.)(?<={'|'.join(TITLES)}))"
)
