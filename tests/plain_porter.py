"""Pure-Python Porter (1980) stemmer, used as a reference for testing the column expression."""

STEP_2_RULES = """ational:ate tional:tion enci:ence anci:ance izer:ize abli:able alli:al entli:ent eli:e
    ousli:ous ization:ize ation:ate ator:ate alism:al iveness:ive fulness:ful ousness:ous aliti:al
    iviti:ive biliti:ble"""
STEP_3_RULES = "icate:ic ative: alize:al iciti:ic ical:ic ful: ness:"
STEP_4_RULES = """al: ance: ence: er: ic: able: ible: ant: ement: ment: ent: ion: ou: ism: ate: iti: ous:
    ive: ize:"""
SUFFIXES = [
    rule.split(":")[0]
    for step in (STEP_2_RULES, STEP_3_RULES, STEP_4_RULES)
    for rule in step.split()
]


def shape(word):
    cv_pattern = ""
    for letter in word:
        is_vowel = letter in "aeiou" or (letter == "y" and cv_pattern.endswith("c"))
        cv_pattern += "v" if is_vowel else "c"
    return cv_pattern


def measure(word):
    return shape(word).count("vc")


def ends_with_cvc(word):
    return shape(word).endswith("cvc") and word[-1] not in "wxy"


def replace_longest_suffix(word, rules, condition):
    matching_rules = [
        rule.split(":") for rule in rules.split() if word.endswith(rule.split(":")[0])
    ]
    if not matching_rules:
        return word
    suffix, replacement = max(matching_rules, key=lambda rule: len(rule[0]))
    base = word.removesuffix(suffix)
    return base + replacement if condition(base, suffix) else word


def strip_participle(word):
    if word.endswith("eed"):
        return word[:-1] if measure(word[:-3]) else word
    base = replace_longest_suffix(word, "ed: ing:", lambda base, _: "v" in shape(base))
    if base == word:
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base[-1] == base[-2:-1] and shape(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if measure(base) == 1 and ends_with_cvc(base) else base


def stem(word):
    if len(word) <= 2:
        return word
    word = replace_longest_suffix(word, "sses:ss ies:i ss:ss s:", lambda base, _: True)
    word = strip_participle(word)
    word = replace_longest_suffix(word, "y:i", lambda base, _: "v" in shape(base))
    word = replace_longest_suffix(word, STEP_2_RULES, lambda base, _: measure(base) > 0)
    word = replace_longest_suffix(word, STEP_3_RULES, lambda base, _: measure(base) > 0)
    word = replace_longest_suffix(
        word,
        STEP_4_RULES,
        lambda base, suffix: measure(base) > 1
        and (suffix != "ion" or base[-1] in "st"),
    )
    word = replace_longest_suffix(
        word, "e:", lambda base, _: measure(base) > (1 if ends_with_cvc(base) else 0)
    )
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word
