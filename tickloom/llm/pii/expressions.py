"""SQL expression builders for processing text spans within a row."""


def let(body: str, **bindings: str) -> str:
    """Wrap `body` in named bindings that are each evaluated once. A binding may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def exclusive_scan(array_col: str, combine: str) -> str:
    """Return SQL for an exclusive prefix scan of `array_col` using `combine` (e.g. "{} + {}"), starting from 0.

    Appending to an array copies it, so the scan runs within chunks and across the chunk totals. This avoids quadratic
    time on texts with many spans.
    """
    fold_template = f"aggregate({{}}, 0, (total, x) -> {combine.format('total', 'x')})"
    scan_step = f"(folds, x) -> concat(folds, array({combine.format('element_at(folds, -1)', 'x')}))"
    return let(
        f"flatten(transform(chunks, (chunk, i) -> aggregate(chunk, array({fold_template.format('slice(totals, 1, i)')}), "
        f"{scan_step}, folds -> slice(folds, 1, size(chunk)))))",
        width=f"int(sqrt(size({array_col}))) + 16",
        chunks=f"transform(sequence(0, size({array_col}), width), skipped -> slice({array_col}, skipped + 1, width))",
        totals=f"transform(chunks, chunk -> {fold_template.format('chunk')})",
    )


def extract_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]+', '')"


def luhn_checksum(digits: str) -> str:
    """Return SQL for the Luhn checksum of a digit string. Valid card numbers give a multiple of 10."""
    weighted_digits = f"transform(regexp_extract_all(reverse({digits}), '.', 0), (digit, i) -> int(digit) * (1 + i % 2))"
    return f"aggregate({weighted_digits}, 0, (total, x) -> total + IF(x > 9, x - 9, x))"
