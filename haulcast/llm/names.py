"""Patterns for detecting person names, and surrogate names to replace them. Patterns use Java regex syntax."""

# Common given names by script and gender. Each marks the start of a name and is replaced by another from the same list.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Aisha Alice Anna Barbara Camille Carmen Claudia Elizabeth Emily Emma Fatima Isabel Jane
        Jennifer Jessica Julia Karen Katharina Keiko Laura Linda Lucía Margaret Maria María Marie Mary Mei Monika
        Nathalie Olga Olivia Patricia Priya Sabine Sarah Sophie Sunita Susan Ursula""",
    (
        "Latin",
        "male",
    ): """Ahmed Amit Andreas Antonio Carlos Charles Daniel David François Hans Hiroshi Ivan Jacques
        James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas Paul Peter
        Philippe Pierre Rahul Richard Robert Stefan Thomas Wei William Wolfgang""",
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος",
}
# Replacements for all other names: given names when a title indicates the gender, stems to combine with one of the
# `NAME_ENDINGS`, and otherwise family names without such an ending.
SURROGATE_NAMES = {
    "Latin female": "agnes beatrice celia doris edith frances greta helen irene judith lois mabel nora rosa tessa vera",
    "Latin male": "arthur bernard colin dennis edgar felix gordon harold jasper lionel neil oscar ralph simon walter",
    "Latin stem": "adrian albert alessandr august emili fabi fernand flavi lucian marcell octavi renat silvi valentin",
    "Latin family": "abbott barker conway dalton ellis foster gibson hayes ingram keller lambert mercer nolan osborne",
    "Cyrillic female": "алла варвара вера галина дарья зоя ксения лариса нина полина",
    "Cyrillic male": "антон борис вадим глеб денис егор леонид олег роман фёдор",
    "Cyrillic stem": "бел ветр волк гром дуб зуб крыл мороз орл сокол",
    "Cyrillic family": "бондарь гончар коваль кравчук лебедь мельник савчук ткач",
    "Greek female": "αθηνά δάφνη ειρήνη ζωή θάλεια κλειώ φωτεινή",
    "Greek male": "ανδρέας θωμάς μάρκος πέτρος σπύρος στέφανος φώτης",
    "Greek stem": "βλάχ γαλάν δούκ καρρ λαζάρ μακρ ράπτ",
    "Greek family": "αδάμ γαβριήλ δανιήλ εμμανουήλ μιχαήλ συμεών",
}
# Suffixes that indicate the gender of a name.
NAME_ENDINGS = "a o а ая ев ева ий ин ина ов ова α ας η ης ος ου"

# Honorifics that indicate a name follows.
FEMALE_TITLES = "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta госпожа"
MALE_TITLES = "Herr Monsieur Mr Señor Sr господин"
OTHER_TITLES = "Dr Prof"
# Name particles, which are not replaced.
PARTICLES = "al bin da de del den der di dos du la le van von"
# Stop words that often start a sentence and are not names, even if the corpus rarely has them in lowercase.
FUNCTION_WORDS = """And But Das Der Die El For He How If In It La Le Les Los Please She So That The There They This We
    What When You"""


def any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


CLAN_PREFIX = r"(?:[DO]['’])?"
_WORD = rf"(?<!\p{{L}}){CLAN_PREFIX}\p{{Lu}}\p{{Ll}}{{1,30}}+(?:\p{{Lu}}\p{{Ll}}{{1,30}}+)?(?!\p{{L}})"
_WORD_IN_CAPITALS = rf"(?<!\p{{L}}){CLAN_PREFIX}\p{{Lu}}{{2,62}}+(?!\p{{L}})"
_INITIAL = r"(?<!\p{L})\p{Lu}(?=\. ?\p{L})"
_BEFORE_WORD = rf"(?:\p{{Lu}}\. ?){{0,3}}(?:{any_of(PARTICLES)} ){{0,2}}"

TITLES_PATTERN = (
    rf"(?:{any_of(f'{FEMALE_TITLES} {MALE_TITLES} {OTHER_TITLES}')}\.? ){{1,3}}"
)
# Matches one word of a name in any form that is replaced: capitalised, uppercase or an initial.
NAME_PART_PATTERN = rf"(?=\p{{Lu}})(?:{_WORD}|{_WORD_IN_CAPITALS}|{_INITIAL})"
# Matches up to three words that follow a title, start with a known given name, or precede an email in angle brackets.
PERSON_NAME_PATTERN = (
    r"(?![ a-z])(?<!\p{L})(?=\p{L}++\.?[ -](?:\p{Ll}{2,3} ){0,2}\p{Lu})"
    rf"(?:{TITLES_PATTERN}{_BEFORE_WORD}"
    rf"|(?={any_of(' '.join(GIVEN_NAMES.values()))} {_BEFORE_WORD}{_WORD})"
    rf"|(?={_WORD} {_WORD} <[^\s<>@]{{1,64}}@))"
    rf"{_WORD}(?:(?:-| {_BEFORE_WORD}){_WORD}){{0,2}}"
)
