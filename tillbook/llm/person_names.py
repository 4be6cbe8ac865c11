"""Common given names and titles by script and gender, plus stems and suffixes for generating family names."""

from __future__ import annotations

import unicodedata

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"

GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """Alice Amanda Amelia Amélie Angela Anna Anne Barbara Beatriz Brigitte Camille Carmen Caroline
        Catherine Charlotte Chloé Christine Claire Clara Claudia Cristina Diana Dolores Elena Elizabeth Emily Emma
        Fatima Francesca Gabriele Giulia Hannah Helen Helga Ingrid Isabel Isabelle Jane Jennifer Jessica Julia Julie
        Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Marta Mary Michelle Monika Nancy Nathalie
        Nicole Olivia Patricia Petra Pilar Priya Rachel Rebecca Sabine Sandra Sarah Sofia Sophie Susan Sylvie Ursula""",
    (
        "LATIN",
        MALE,
    ): """Ahmed Alain Alejandro Alexander Andreas Andrew Anthony Antoine Antonio Benjamin Brian Carlos
        Charles Christopher Daniel David Diego Dieter Edward Fernando Francisco François George Giuseppe Hans Henry
        Jacques James Javier John Jorge José Joseph Juan Jürgen Kevin Klaus Laurent Louis Luis Lukas Manuel Marco
        Matthew Michael Miguel Mohammed Nicolas Oliver Pablo Paul Pedro Peter Philippe Pierre Rahul Richard Robert
        Stefan Steven Thomas William Wolfgang""",
    (
        "CYRILLIC",
        FEMALE,
    ): """Александра Анастасия Анна Валентина Вера Галина Дарья Екатерина Елена Ирина Ксения Людмила
        Марина Мария Надежда Наталья Оксана Ольга Светлана Татьяна Юлия""",
    (
        "CYRILLIC",
        MALE,
    ): """Александр Алексей Андрей Борис Василий Виктор Владимир Дмитрий Евгений Иван Игорь Максим
        Михаил Николай Олег Павел Пётр Сергей Степан Юрий""",
    (
        "GREEK",
        FEMALE,
    ): "Αγγελική Αικατερίνη Αναστασία Βασιλική Δέσποινα Δήμητρα Ελένη Ευαγγελία Ιωάννα Μαρία Σοφία",
    (
        "GREEK",
        MALE,
    ): "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παναγιώτης Σπύρος Χρήστος",
}
GIVEN_NAMES = {group: names.split() for group, names in GIVEN_NAMES.items()}
GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}

GENDER_BY_TITLE = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Mlle Señora Señorita Sra Госпожа Κυρία".split(),
        FEMALE,
    ),
    **dict.fromkeys(
        "Mr Sir Herr Herrn Monsieur Señor Sr Господин Κύριος".split(), MALE
    ),
    **dict.fromkeys("Dr Prof Professor".split(), UNKNOWN),
}
ABBREVIATED_TITLES = frozenset("Mr Mrs Ms Mme Mlle Sr Sra Dr Prof".split())

FAMILY_NAME_STEMS = {
    "LATIN": "ash bel brad cal dar eld fair gar hal kel lang mar nor pen red sel thorn val west win".split(),
    "CYRILLIC": "бел вол гор гром дуб зим кам лес мир нов озер пол род свет тих яр".split(),
    "GREEK": "αλεξ βασιλ γαλαν δημ ζαχαρ καλ λαμπρ μακρ νικολ πετρ σταυρ φωτ".split(),
}
FAMILY_NAME_SUFFIXES = {
    (
        "LATIN",
        UNKNOWN,
    ): "berg by den field ford ham ley man mont son ton well wick wood".split(),
    ("CYRILLIC", FEMALE): "ова ева ина ская".split(),
    ("CYRILLIC", MALE): "ов ев ин ский".split(),
    ("CYRILLIC", UNKNOWN): "енко ук ич".split(),
    ("GREEK", FEMALE): "οπούλου άκη ίδου".split(),
    ("GREEK", MALE): "όπουλος άκης ίδης".split(),
    ("GREEK", UNKNOWN): "ίου όγλου".split(),
}


def get_unicode_script(character: str) -> str:
    """Return the first word of the character's Unicode name, such as LATIN, CYRILLIC or CJK."""
    return unicodedata.name(character, "").partition(" ")[0]


def infer_family_name_gender(name: str) -> str:
    """Infer gender from a family name's suffix, or return ``UNKNOWN`` if the suffix is not gendered."""
    for gender in (FEMALE, MALE):
        if name.endswith(
            tuple(FAMILY_NAME_SUFFIXES.get((get_unicode_script(name[0]), gender), ()))
        ):
            return gender
    return UNKNOWN
