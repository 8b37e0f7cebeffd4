"""Word lists for detecting personal names and generating their surrogates."""

# Common given names, keyed by script and typical gender.
GIVEN_NAMES = {
    ("Latin", "female"): """
        Alice Amelia Anna Barbara Camille Carmen Charlotte Chloe Claire Claudia Elena Elizabeth Emily Emma Fatima
        Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie Mary
        Monika Nancy Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula
    """,
    ("Latin", "male"): """
        Ahmed Alexander Andrew Antonio Carlos Charles Christopher Daniel David Diego Edward Felix Francisco George
        Hans Henry Jacques James Javier Jean John Jose Joseph Juan Klaus Louis Lukas Marco Matthew Michael Miguel
        Mohammed Oliver Pablo Paul Peter Pierre Richard Robert Stefan Thomas William
    """,
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}

# Honorifics that precede a name: abbreviations, which may end in a period, and full words.
SHORT_TITLES = ("Dr", "Mlle", "Mme", "Mr", "Mrs", "Ms", "Mx", "Prof", "Sr", "Sra")
FULL_TITLES = ("Frau", "Herr", "Madame", "Miss", "Monsieur", "Señor", "Señora")

# Gendered surname suffixes in Russian, Polish, Czech, Icelandic and Greek.
GENDERED_ENDINGS = (
    *("ов", "ова", "ев", "ева", "ин", "ина", "ский", "ская"),
    *("ski", "ska", "ová", "sson", "dóttir"),
    *("ος", "ου", "ης", "η", "ας"),
)

# Consonants and vowels used to generate surrogate words, keyed by script. Syllabaries use the same list for both.
LETTERS = {
    "Latin": ("bcdfghklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстфхш", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αεηιο"),
    "Arabic": ("بتجحدرزسشفقكلمن", "اوي"),
    "Hebrew": ("בגדזחטלסקרשת", "אוי"),
    "Han": ("王李张刘陈杨黄赵吴周徐孙马朱胡郭",) * 2,
    "Hiragana": ("あいうえおかきくけこさしすせそた",) * 2,
    "Katakana": ("アイウエオカキクケコサシスセソタ",) * 2,
    "Hangul": ("김이박최정강조윤장임한오서신권황",) * 2,
}
