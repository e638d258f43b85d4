from html.parser import HTMLParser

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


class Element:
    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children = []

    @property
    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def matches(self, selectors):
        tag, *classes = selectors[-1].split(".")
        if self.tag != tag or not set(classes) <= set(
            self.attrs.get("class", "").split()
        ):
            return False
        return len(selectors) == 1 or any(
            ancestor.matches(selectors[:-1]) for ancestor in self.ancestors()
        )

    def select(self, selector):
        return [
            element
            for element in self.descendants()
            if element.matches(selector.split())
        ]

    def texts(self, selector):
        return [element.text for element in self.select(selector)]

    def nth(self, selector, index):
        """Return the matching element at `index`, or an empty placeholder if there is none."""
        return (self.select(selector)[index:] or [Element(None, {}, None)])[0]

    def nth_text(self, selector, index=0):
        return (self.texts(selector)[index:] or [None])[0]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Element(None, {}, None)

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in attrs}, self.open)
        self.open.children.append(element)
        if tag not in VOID_TAGS:
            self.open = element

    def handle_endtag(self, tag):
        for element in [self.open, *self.open.ancestors()]:
            if element.tag == tag:
                self.open = element.parent
                return

    def handle_data(self, data):
        self.open.children.append(data)


def parse_html(markup):
    builder = _TreeBuilder()
    builder.feed(markup or "")
    builder.close()
    return builder.root
