"""Email delivery of published report pages."""

from __future__ import annotations

import smtplib
from email.message import EmailMessage

from pyspark.sql import DataFrame


def mail_pages(
    pages: DataFrame,
    recipient: str,
    sender: str,
    smtp_host: str,
    subject_col: str = "title",
) -> int:
    """Send each page as an attachment in a separate email and return the number sent.

    Emails are sent from the driver because a retried task would send duplicates.
    """
    sent_count = 0
    with smtplib.SMTP(smtp_host) as server:
        for path, subject, html in pages.select(
            "path", subject_col, "html"
        ).toLocalIterator():
            message = EmailMessage()
            message["From"], message["To"], message["Subject"] = (
                sender,
                recipient,
                " ".join(subject.split()),
            )
            message.add_attachment(
                html, subtype="html", filename=path.rpartition("/")[2]
            )
            server.send_message(message)
            sent_count += 1
    return sent_count
